"""Data quality checks for raw filing data that extraction would silently drop or set to null."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.errors import DataQualityError
from wardledger.forms import Folder
from wardledger.functions.parsing import parse_date, to_measure
from wardledger.functions.sql import named_columns
from wardledger.operators.extraction import HEADER_FIELDS, cell_value
from wardledger.schemas import (
    CELL_ADDRESS,
    CELL_KEY,
    DATE_COLUMNS,
    FOLDER_KEY,
    REPORT_KEY,
)
from wardledger.session import run_concurrently
from wardledger.sources.inline import create_inline_table
from wardledger.sources.scratch import materialize
from wardledger.sources.tables import ALPHA, NUMERIC, Filings
from wardledger.sources.variable_map import VariableMap

ROW_COUNT_COLUMNS = ("header_rows", "numeric_rows", "alpha_rows")

# Each cell hash maps to one of the Bloom filter's 2**20 words and to four bits within that word.
_BLOOM_WORD_SQL = "shiftrightunsigned(cell_hash, 44)"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(cell_hash, {shift}) & 63))"
    for shift in (0, 6, 12, 18)
)


def union_tagged_rows(filings: Filings) -> DataFrame:
    """Union the keys and addresses of all three raw tables, tagging each row with its table.

    `ROW_COUNT_COLUMNS` holds one 0/1 indicator per table. Summing these compares the tables
    without a join, and map-side aggregation shrinks very large reports before the shuffle.
    """
    headers = filings.headers.select(
        "*", *named_columns(**dict.fromkeys(CELL_ADDRESS, "string(NULL)"))
    )
    tables = zip(
        ROW_COUNT_COLUMNS,
        (headers, filings.numeric_cells, filings.alpha_cells),
        strict=True,
    )
    tagged_dfs = [
        df.selectExpr(
            *FOLDER_KEY,
            "rpt_rec_num AS report",
            *CELL_ADDRESS,
            *[
                f"{int(column == indicator_col)} AS {column}"
                for column in ROW_COUNT_COLUMNS
            ],
        )
        for indicator_col, df in tables
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def sum_row_counts(
    df: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Sum the three `ROW_COUNT_COLUMNS` per group and compute any extra aggregates."""
    totals = {column: f"coalesce(sum({column}), 0)" for column in ROW_COUNT_COLUMNS}
    return df.groupBy(*group_cols).agg(*named_columns(**totals, **extra_aggs))


def find_incomplete_folders(filings: Filings, folders: Sequence[Folder]) -> DataFrame:
    """Return row counts for the given folders that lack headers, numeric cells or alpha cells."""
    expected = create_inline_table(
        filings.headers.sparkSession, folders, "form_version STRING, folder_year INT"
    )
    actual = union_tagged_rows(filings.within(folders))
    counts = sum_row_counts(
        actual.unionByName(expected, allowMissingColumns=True), FOLDER_KEY
    )
    return counts.filter(F.least(*ROW_COUNT_COLUMNS) == 0)


def find_orphan_cells(filings: Filings) -> DataFrame:
    """Return the reports that have cells but no header in the same form and folder."""
    counts = sum_row_counts(union_tagged_rows(filings), REPORT_KEY)
    return counts.filter("header_rows = 0").drop("header_rows")


def find_duplicate_candidates(cells: DataFrame) -> DataFrame:
    """Return all rows of every duplicated cell, plus a few false positives.

    Duplicates are rare. Finding them by hash shuffles eight bytes per cell, and leaves few rows
    for the caller to group by the full key. The duplicate hashes are broadcast as a Bloom filter
    of bounded size, so the cells are not shuffled regardless of the number of duplicates.
    """
    hashed = cells.withColumn("cell_hash", F.xxhash64(*CELL_KEY))
    duplicate_hashes = (
        hashed.groupBy("cell_hash").count().filter("count > 1").drop("count")
    )
    bloom_filter = duplicate_hashes.groupBy(*named_columns(word=_BLOOM_WORD_SQL)).agg(
        *named_columns(bits=f"bit_or({_BLOOM_MASK_SQL})")
    )
    might_contain = F.expr(
        f"{_BLOOM_WORD_SQL} = word AND (({_BLOOM_MASK_SQL}) & ~bits) = 0"
    )
    return hashed.join(
        F.broadcast(materialize(bloom_filter)), might_contain, "semi"
    ).drop("cell_hash")


def find_duplicate_cells(filings: Filings) -> DataFrame:
    """Return cell addresses duplicated within a report, with a `conflict` flag if values differ.

    Numbers are compared numerically and text exactly; nulls and invalid values are ignored.
    """

    def find_source_duplicates(source: str) -> DataFrame:
        cells = filings.cells(source).withColumnRenamed("rpt_rec_num", "report")
        return (
            find_duplicate_candidates(cells)
            .withColumn("value", cell_value(source))
            .groupBy(*CELL_KEY)
            .agg(
                *named_columns(
                    copies="count(*)", distinct_values="count(DISTINCT value)"
                )
            )
            .filter("copies > 1")
            .selectExpr(
                f"'{source}' AS cell_source", "*", "distinct_values > 1 AS conflict"
            )
        )

    numeric_duplicates, alpha_duplicates = run_concurrently(
        filings.headers.sparkSession,
        partial(find_source_duplicates, NUMERIC),
        partial(find_source_duplicates, ALPHA),
    )
    return numeric_duplicates.unionByName(alpha_duplicates)


def with_variable_name(cells: DataFrame, variable_map: VariableMap) -> DataFrame:
    """Add the numeric `variable_name` mapped to each row's address, or null if unmapped.

    If several variables share an address, the name that sorts first is used.
    """
    join_keys = ["form_version", *CELL_ADDRESS]
    variable_names = (
        variable_map.for_source(NUMERIC)
        .to_frame(cells.sparkSession)
        .groupBy(*join_keys)
        .agg(F.min("variable_name").alias("variable_name"))
    )
    return cells.join(variable_names, join_keys, "left")


def find_invalid_numbers(
    numeric_cells: DataFrame, variable_map: VariableMap
) -> DataFrame:
    """Return non-empty numeric cells that aren't finite numbers, with `variable_name` if mapped."""
    invalid_cells = numeric_cells.filter(
        (F.col("itm_val_num") != "") & to_measure("itm_val_num").isNull()
    )
    return with_variable_name(invalid_cells, variable_map)


def find_invalid_measures(
    numeric_cells: DataFrame, variable_map: VariableMap, *, strict: bool = False
) -> DataFrame:
    """Return non-empty numeric cells that aren't finite numbers, with a `mapped` flag.

    With `strict`, raises `DataQualityError` if any of them is mapped to a variable.
    """
    findings = find_invalid_numbers(numeric_cells, variable_map).selectExpr(
        *FOLDER_KEY,
        "rpt_rec_num AS report",
        *CELL_ADDRESS,
        "itm_val_num",
        "variable_name IS NOT NULL AS mapped",
    )
    if strict:
        raise_if_any(findings.filter("mapped"), "A mapped numeric cell holds no number")
    return findings


def find_invalid_dates(headers: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return one row per header row and date field that is 'missing', 'invalid' or 'reversed'.

    With `strict`, raises `DataQualityError` if any date is invalid.
    """

    def build_check_sql(date_col: str) -> str:
        raw_col = HEADER_FIELDS[date_col]
        is_reversed = "fy_end < fy_start" if date_col == "fy_end" else "false"
        problem_sql = f"""
            CASE WHEN {raw_col} IS NULL OR {raw_col} = '' THEN 'missing'
                 WHEN {date_col} IS NULL THEN 'invalid'
                 WHEN {is_reversed} THEN 'reversed' END
        """
        return f"named_struct('field', '{raw_col}', 'problem', {problem_sql}, 'raw_text', {raw_col})"

    findings = (
        headers.withColumns(
            {date_col: parse_date(HEADER_FIELDS[date_col]) for date_col in DATE_COLUMNS}
        )
        .selectExpr(
            *FOLDER_KEY,
            "rpt_rec_num AS report",
            f"inline(array({', '.join(map(build_check_sql, DATE_COLUMNS))}))",
        )
        .filter("problem IS NOT NULL")
    )
    if strict:
        raise_if_any(
            findings.filter("problem = 'invalid'"), "A report date cannot be read"
        )
    return findings


def raise_if_any(findings: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with an example row if `findings` is not empty."""
    for finding in findings.take(1):
        raise DataQualityError(f"{message}: {finding.asDict()}")
