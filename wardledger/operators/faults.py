"""Detect faults: unparseable dates and numbers that would become nulls in the panel."""

from pyspark.sql import DataFrame

from wardledger.operators.input_audits import find_invalid_dates, find_invalid_numbers
from wardledger.operators.joins import broadcast_if_small, lookup_join
from wardledger.schemas import FOLDER_KEY, REPORT_KEY
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import VariableMap

INVALID_DATE = "date"
INVALID_NUMBER = "number"

_RAW_KEY = (*FOLDER_KEY, "rpt_rec_num")


def find_faults(filings: Filings, variable_map: VariableMap) -> DataFrame:
    """Return the report key, `kind`, `field` and `raw_text` of every fault, including duplicates.

    A fault is a non-empty but invalid date, or an invalid value in a mapped numeric cell of a
    report that has a header. Missing dates, reversed dates and conflicting cells are not faults.
    """
    date_faults = find_invalid_dates(filings.headers).filter("problem = 'invalid'")
    date_faults = date_faults.selectExpr(
        *REPORT_KEY, f"'{INVALID_DATE}' AS kind", "field", "raw_text"
    )
    invalid_cells = find_invalid_numbers(filings.numeric_cells, variable_map).dropna(
        subset="variable_name"
    )
    number_faults = lookup_join(
        invalid_cells, filings.headers.select(*_RAW_KEY).distinct(), _RAW_KEY, "semi"
    )
    detail_cols = (f"'{INVALID_NUMBER}'", "variable_name", "itm_val_num")
    return date_faults.union(number_faults.selectExpr(*_RAW_KEY, *detail_cols))


def split_by_faults(filings: Filings, faults: DataFrame) -> tuple[Filings, Filings]:
    """Split filings into valid and faulty reports, each with all their headers and cells.

    If the faulty report keys are small enough to broadcast, the cells are not shuffled.
    """
    faulty_keys = broadcast_if_small(
        faults.select(*REPORT_KEY).distinct().toDF(*_RAW_KEY)
    )
    return (
        filings.transform(lambda df: lookup_join(df, faulty_keys, _RAW_KEY, "anti")),
        filings.transform(lambda df: lookup_join(df, faulty_keys, _RAW_KEY, "semi")),
    )
