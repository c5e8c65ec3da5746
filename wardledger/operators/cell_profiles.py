"""Data profiling of the raw cells, used to select variables and detect form changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.parsing import to_measure
from wardledger.functions.sql import named_columns, quoted
from wardledger.operators.extraction import (
    attach_variables,
    pivot_cells,
    select_report_header,
)
from wardledger.operators.input_audits import (
    find_duplicate_candidates,
    sum_row_counts,
    union_tagged_rows,
    with_variable_name,
)
from wardledger.operators.joins import broadcast_if_small
from wardledger.schemas import CELL_ADDRESS, CELL_KEY, FOLDER_KEY, REPORT_KEY
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import VariableMap

# Reports with more cells than this are salted into partitions of roughly this size or smaller.
CELLS_PER_PARTITION = 10_000


def variable_coverage(filings: Filings, variable_map: VariableMap) -> DataFrame:
    """Return the share of distinct reports with a usable value, per folder and mapped variable."""
    names = variable_map.names()
    reports_df = select_report_header(filings.headers).select(*REPORT_KEY).distinct()
    counts_df = (
        attach_variables(reports_df, pivot_cells(filings, variable_map))
        .groupBy(*FOLDER_KEY)
        .agg(
            *named_columns(
                _reports="count(*)",
                **{name: f"count({quoted(name)})" for name in names},
            )
        )
        .unpivot(
            [*FOLDER_KEY, "_reports"],
            list(map(quoted, names)),
            "variable_name",
            "filled",
        )
    )
    mapping_df = variable_map.to_frame(counts_df.sparkSession)
    return counts_df.join(
        mapping_df, ["form_version", "variable_name"], "semi"
    ).selectExpr(
        *FOLDER_KEY,
        "variable_name",
        "_reports AS reports",
        "filled",
        "filled / _reports AS share",
    )


def address_catalog(numeric_cells: DataFrame, variable_map: VariableMap) -> DataFrame:
    """Return each numeric address's cell count, distinct report count, value range and variable.

    Distinct reports are counted exactly using bitmaps of 64 consecutive report numbers. Bitmaps
    allow map-side aggregation, whereas `count(DISTINCT ...)` would shuffle every cell.
    """
    address_cols = ("form_version", *CELL_ADDRESS)
    bitmaps_df = (
        numeric_cells.withColumn("value", to_measure("itm_val_num"))
        .groupBy(*address_cols, "folder_year", F.shiftright("rpt_rec_num", 6))
        .agg(
            *named_columns(
                cells="count(*)",
                reports="bit_or(shiftleft(1L, int(rpt_rec_num & 63)))",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )
    catalog_df = bitmaps_df.groupBy(*address_cols).agg(
        *named_columns(
            cells="sum(cells)",
            reports="sum(bit_count(reports))",
            min_value="min(min_value)",
            max_value="max(max_value)",
        )
    )
    return with_variable_name(catalog_df, variable_map)


def cell_totals(
    numeric_cells: DataFrame, reports: DataFrame, salts: int = 8
) -> DataFrame:
    """Count the reports with a value and sum those values, per form, fiscal year and address.

    Each report is counted once, in the latest fiscal year among its header rows. As in extraction,
    invalid values are ignored and conflicting duplicates yield no value.
    """
    return (
        resolve_values_with_year(numeric_cells, reports, salts)
        .groupBy("form_version", "fyear", *CELL_ADDRESS)
        .agg(*named_columns(reports="count(*)", total="sum(value)"))
    )


def resolve_values_with_year(
    numeric_cells: DataFrame, reports: DataFrame, salts: int
) -> DataFrame:
    """Return each cell's deduplicated `value` and its report's `fyear`, shuffling the cells once.

    Cells with conflicting values are dropped. Partitioning by report and an address-derived salt
    co-locates duplicates and also serves the join, since the years are replicated for each salt.
    Skewed reports are split across `salts` salt values, or more if their size requires it. All
    other reports use a single salt.
    """
    partition_cols = ["report", *FOLDER_KEY, "salt"]
    cells_df = numeric_cells.withColumnRenamed("rpt_rec_num", "report")
    skewed_df = (
        cells_df.groupBy(*REPORT_KEY)
        .count()
        .filter(F.col("count") > CELLS_PER_PARTITION)
    )
    salt_count_expr = (
        f"int(greatest({salts:d}, ceil(count / {CELLS_PER_PARTITION:d}))) AS parts"
    )
    skewed_df = broadcast_if_small(skewed_df.selectExpr(*REPORT_KEY, salt_count_expr))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(skewed_df, list(REPORT_KEY), "left").fillna({"parts": 1})

    years_df = (
        reports.groupBy(*REPORT_KEY)
        .agg(F.max("fyear").alias("fyear"))
        .dropna(subset="fyear")
    )
    years_df = with_salt_count(years_df).withColumn(
        "salt", F.expr("explode(sequence(0, parts - 1))")
    )
    # The explode blocks predicate pushdown, so the value is not parsed again for the null filter.
    value = F.explode(F.array(to_measure("itm_val_num")))
    salt = F.pmod(F.hash(*CELL_ADDRESS), F.col("parts"))
    return (
        with_salt_count(cells_df)
        .withColumns({"value": value, "salt": salt})
        .dropna(subset="value")
        .select(*partition_cols, *CELL_ADDRESS, "value")
        .repartition(*partition_cols)
        .join(years_df.drop("parts").hint("shuffle_hash"), partition_cols)
        .groupBy(*partition_cols, "fyear", *CELL_ADDRESS)
        .agg(*named_columns(value="min(value)", highest="max(value)"))
        .filter("value = highest")
    )


def report_sizes(filings: Filings) -> DataFrame:
    """Count rows per table and distinct worksheets and addresses for each report with a header.

    Distinct addresses are computed as total cells minus duplicates, which avoids grouping all
    cells by cell key.
    """
    tagged_df = union_tagged_rows(filings)
    worksheet_counts_df = sum_row_counts(tagged_df, [*REPORT_KEY, "wksht_cd"])
    duplicate_counts_df = (
        find_duplicate_candidates(tagged_df.filter("header_rows = 0"))
        .groupBy(*CELL_KEY)
        .agg(*named_columns(surplus="count(*) - 1"))
        .filter("surplus > 0")
        .drop(*CELL_ADDRESS)
    )
    sizes_df = sum_row_counts(
        worksheet_counts_df.unionByName(duplicate_counts_df, allowMissingColumns=True),
        REPORT_KEY,
        worksheets="count(wksht_cd)",
        addresses="sum(numeric_rows + alpha_rows) - coalesce(sum(surplus), 0)",
    )
    return sizes_df.filter("header_rows > 0")
