"""Predefined queries. Each takes a SparkSession and an input folder and returns a DataFrame.

The folder may contain Parquet tables or year folders of CSV files. Queries recompute from this
input on every call and read only the variables and years they need. Any output is written to a new
folder under `spark.checkpoint.dir`; for durable output, call the jobs in `wardledger.plans` and
`wardledger.streaming` with your own `Store`.
"""
