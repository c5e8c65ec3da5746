"""Spark pipelines that build a panel from raw hospital cost reports and estimate penalty effects."""

__version__ = "0.1.0"
