"""Pivot sparse worksheet cells into one wide row per report header.

All variables of a cell table are extracted in a single filtered scan. Each variable's min and max
are aggregated per report and block of a few variables, so the cost per cell does not depend on the
size of the variable map. Min and max support map-side aggregation, and they are equal if and only
if all duplicates of a cell have the same value. A report's blocks are then merged into one row.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.forms import ALPHA_KIND, HEADER_KIND, NUMERIC_KIND, Form
from wardledger.functions.parsing import empty_to_null, to_measure
from wardledger.functions.sql import named_columns, quoted, text_literal
from wardledger.operators.joins import order_keys_ids_first, lookup_join
from wardledger.schemas import ADDRESS_COLUMNS, CELL_ADDRESS, FOLDER_KEY, REPORT_KEY
from wardledger.sources.scratch import materialize
from wardledger.sources.tables import (
    CORRUPT_RECORD_COLUMN,
    CELL_SOURCES,
    NUMERIC,
    Filings,
)
from wardledger.sources.variable_map import VariableMap

BLOCK_VARIABLES = 16

# Header fields used by the study, mapped from wide-table column name to raw column name.
HEADER_FIELDS = {
    "provider_number": "prvdr_num",
    "npi": "npi",
    "fy_start": "fy_bgn_dt",
    "fy_end": "fy_end_dt",
    "date_processed": "proc_dt",
    "date_created": "fi_creat_dt",
    "status": "rpt_stus_cd",
}


def select_report_header(
    headers: DataFrame, key: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Select the key and `HEADER_FIELDS` from the raw headers, converting empty strings to null."""
    fields = [
        empty_to_null(raw_name).alias(name) for name, raw_name in HEADER_FIELDS.items()
    ]
    return headers.withColumnRenamed("rpt_rec_num", "report").select(*key, *fields)


def cell_value(source: str) -> Column:
    """Parse a raw cell as a finite number or exact text, depending on `source`; otherwise null."""
    return (
        to_measure("itm_val_num") if source == NUMERIC else empty_to_null("itm_val_num")
    )


def select_mapped_cells(
    cells: DataFrame, variable_map: VariableMap, source: str
) -> DataFrame:
    """Return the mapped cells of one source, with their map entry and a typed `value`.

    Any corrupt records in the input are kept as rows without a map entry.
    """
    source_map = variable_map.for_source(source)

    def build_in_predicate(column: str) -> str:
        literals = sorted(
            {text_literal(getattr(entry, column)) for entry in source_map.entries}
        )
        return f"{column} IN ({', '.join(literals) or 'NULL'})"

    is_corrupt = (
        f"{CORRUPT_RECORD_COLUMN} IS NOT NULL"
        if CORRUPT_RECORD_COLUMN in cells.columns
        else "false"
    )
    # The join alone is sufficient, but only the IN predicates are pushed down to skip row groups.
    return (
        cells.filter(
            f"{' AND '.join(map(build_in_predicate, CELL_ADDRESS))} OR {is_corrupt}"
        )
        .withColumns(
            {
                c: F.expr(f"if({is_corrupt}, NULL, {c})")
                for c in ("wksht_cd", "itm_val_num")
            }
        )
        .join(
            source_map.to_frame(cells.sparkSession),
            ["form_version", *CELL_ADDRESS],
            "left",
        )
        .filter(f"variable_index IS NOT NULL OR {is_corrupt}")
        .withColumnRenamed("rpt_rec_num", "report")
        .withColumn("value", cell_value(source))
    )


def _blocks(
    cells: DataFrame,
    variable_map: VariableMap,
    source: str,
    key: Sequence[str],
    **extra_keys: str,
) -> DataFrame:
    """Aggregate cells per key and `block` into `agreed` values and a `conflicts` array.

    The array has null elements for variables without a conflict. With a single block, the `block`
    column is omitted so that the rows stay partitioned by the key alone.
    """
    names = variable_map.for_source(source).names()
    names_sql = f"array({', '.join(map(text_literal, names))})"
    agreed, conflicts, block_offset = {}, {}, "0"
    if len(names) > BLOCK_VARIABLES:
        extra_keys["block"] = f"int(variable_index DIV {BLOCK_VARIABLES})"
        block_offset = f"block * {BLOCK_VARIABLES}"
    for slot in range(min(len(names), BLOCK_VARIABLES)):
        min_sql, max_sql = (
            f"{agg_func}(value) FILTER (WHERE slot = {slot})"
            for agg_func in ("min", "max")
        )
        agreed[f"agreed{slot}"] = f"if({min_sql} = {max_sql}, {min_sql}, NULL)"
        name_sql = f"get({names_sql}, {block_offset} + {slot})"
        conflicts[f"{min_sql} <> {max_sql}"] = _conflict_struct_sql(
            name_sql, "'conflict'", min_sql, max_sql
        )
    conflicts_sql = ", ".join(
        f"if({condition}, {struct_sql}, NULL)"
        for condition, struct_sql in conflicts.items()
    )
    aggregates = named_columns(
        **agreed,
        conflicts=f"if({' OR '.join(conflicts)}, array({conflicts_sql}), NULL)",
    )
    derived_cols = named_columns(
        slot=f"variable_index % {BLOCK_VARIABLES}", **extra_keys
    )
    cells = select_mapped_cells(cells, variable_map, source).select("*", *derived_cols)
    return cells.groupBy(*order_keys_ids_first(cells, key), *extra_keys).agg(
        *aggregates
    )


def _conflict_struct_sql(
    variable: str, reason: str, filed: str, also_filed: str = "NULL"
) -> str:
    return (
        f"named_struct('variable_name', {variable}, 'reason', {reason},"
        f" 'filed', string({filed}), 'also_filed', string({also_filed}))"
    )


def _aggregate_variables(
    filings: Filings, variable_map: VariableMap, key: Sequence[str], **extra_keys: str
) -> DataFrame:
    """Aggregate cells per key into one column per variable and `_conflicts_<source>` per source."""
    if not variable_map.entries:
        raise ValueError("The variable map is empty")

    def aggregate_source(source: str) -> DataFrame:
        names = variable_map.for_source(source).names()
        df = _blocks(filings.cells(source), variable_map, source, key, **extra_keys)
        value_template = "agreed{1}"
        # A single block already has one row per report, so it needs no second aggregation.
        if len(names) > BLOCK_VARIABLES:
            slots = ", ".join(f"agreed{slot}" for slot in range(BLOCK_VARIABLES))
            aggregates = named_columns(
                blocks=f"map_from_entries(collect_list(struct(block, array({slots}))))",
                conflicts="flatten(collect_list(conflicts))",
            )
            df = df.groupBy(*order_keys_ids_first(df, key), *extra_keys).agg(
                *aggregates
            )
            value_template = "blocks[{0}][{1}]"
        columns = {
            name: value_template.format(*divmod(i, BLOCK_VARIABLES))
            for i, name in enumerate(names)
        }
        columns[f"_conflicts_{source}"] = "coalesce(conflicts, array())"
        return df.select(*key, *extra_keys, *named_columns(**columns))

    # Both aggregates are co-partitioned, so joining them needs no shuffle.
    source_dfs = map(aggregate_source, variable_map.sources())
    return reduce(
        lambda left, right: left.join(right, [*key, *extra_keys], "full"), source_dfs
    )


def pivot_cells(
    filings: Filings, variable_map: VariableMap, key: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Pivot mapped cells into one row per report and one column per variable.

    Reports without a mapped cell are omitted. Nulls and invalid values are ignored, and identical
    cells are deduplicated. Conflicting duplicates give null, since there is no way to tell which
    is correct. A cell table that the map doesn't use is not read.
    """
    return _aggregate_variables(filings, variable_map, key).select(
        *key, *map(quoted, variable_map.names())
    )


def attach_variables(
    reports: DataFrame, variables: DataFrame, key: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Left join the output of `pivot_cells` to reports. Reports without cells get nulls."""
    if colliding_cols := set(reports.columns) & set(variables.columns) - set(key):
        raise ValueError(
            f"Variables may not be named like report columns: {sorted(colliding_cols)}"
        )
    return lookup_join(reports, variables, key)


def extract_wide(
    filings: Filings, variable_map: VariableMap, key: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Return one row per header row, including duplicates, with the mapped variables as columns.

    Cells without a header or a mapping are ignored.
    """
    reports = select_report_header(filings.headers, key)
    return attach_variables(reports, pivot_cells(filings, variable_map, key), key)


class ExtractionResult(NamedTuple):
    """The output of `extract_wide`, along with the input records that were rejected.

    `quarantine` has the report, variable and address of each rejected mapped cell, and a `reason`.
    For 'junk', `filed` is the unparseable text. For 'conflict', `filed` and `also_filed` are the
    min and max values. `bad_lines` has the folder, `file_kind` and `line_text` of each distinct
    malformed CSV line. `supplied` has the folders that contain both numeric and alpha mapped cells.
    `variables` has the output of `pivot_cells`.
    """

    wide: DataFrame
    quarantine: DataFrame
    bad_lines: DataFrame
    supplied: DataFrame
    variables: DataFrame


def extract_with_quarantine(
    filings: Filings, variable_map: VariableMap
) -> ExtractionResult:
    """Extract wide rows and rejected records in one eager scan of the cells.

    Reading the results does not rescan the cells.
    """
    # Group each invalid value or corrupt record separately from its report's other cells.
    is_invalid = "value IS NULL AND itm_val_num <> ''"
    quarantine_keys = {
        "_variable": f"if({is_invalid}, variable_name, '')",
        "_text": f"if({is_invalid}, itm_val_num, coalesce({CORRUPT_RECORD_COLUMN}, ''))",
    }
    raw_filings = filings.with_bad_lines()
    aggregated = materialize(
        _aggregate_variables(raw_filings, variable_map, REPORT_KEY, **quarantine_keys)
    )
    valid = aggregated.filter("_text = ''")
    variables = valid.select(*REPORT_KEY, *map(quoted, variable_map.names()))

    conflict_cols = {
        source: f"_conflicts_{source}" for source in variable_map.sources()
    }
    invalid_sql = _conflict_struct_sql("_variable", "'junk'", "_text")
    conflicts_sql = (
        f"flatten(array_compact(array({', '.join(conflict_cols.values())})))"
    )
    quarantined = aggregated.selectExpr(
        *REPORT_KEY, f"inline(if(_text = '', {conflicts_sql}, array({invalid_sql})))"
    )
    map_entries = variable_map.to_frame(aggregated.sparkSession)
    quarantined = quarantined.join(map_entries, ["form_version", "variable_name"])
    detail_cols = (
        "variable_name",
        "cell_source",
        *CELL_ADDRESS,
        "reason",
        "filed",
        "also_filed",
    )

    corrupt_headers = raw_filings.headers.dropna(subset=CORRUPT_RECORD_COLUMN)
    bad_lines = corrupt_headers.select(
        *FOLDER_KEY, F.lit(HEADER_KIND), CORRUPT_RECORD_COLUMN
    ).distinct()
    if filings.as_read:
        corrupt_cells = aggregated.filter("_variable = '' AND _text <> ''")
        for source, conflict_col in conflict_cols.items():
            file_kind = F.lit(NUMERIC_KIND if source == NUMERIC else ALPHA_KIND)
            source_rows = corrupt_cells.filter(f"{conflict_col} IS NOT NULL")
            bad_lines = bad_lines.union(
                source_rows.select(*FOLDER_KEY, file_kind, "_text")
            )
    presence_checks = [
        f"count({conflict_cols[s]}) > 0" if s in conflict_cols else "false"
        for s in CELL_SOURCES
    ]
    return ExtractionResult(
        wide=attach_variables(select_report_header(filings.headers), variables),
        quarantine=quarantined.select(*REPORT_KEY, *detail_cols),
        bad_lines=bad_lines.toDF(*FOLDER_KEY, "file_kind", "line_text"),
        supplied=valid.groupBy(*FOLDER_KEY)
        .agg(*named_columns(both=" AND ".join(presence_checks)))
        .filter("both"),
        variables=variables,
    )


def select_cell(
    filings: Filings, variable_map: VariableMap, variable_name: str
) -> DataFrame:
    """Return the report key and typed value of every cell of one variable, including duplicates."""
    filtered_map = variable_map.only([variable_name])
    if not filtered_map.entries:
        raise ValueError(f"The variable map has no variable {variable_name}")
    source = filtered_map.entries[0].cell_source
    cells = select_mapped_cells(filings.cells(source), filtered_map, source)
    return cells.select(*REPORT_KEY, F.col("value").alias(variable_name))


def attach_cell_copies(
    reports: DataFrame, filings: Filings, variable_map: VariableMap, variable_name: str
) -> DataFrame:
    """Left join one variable to reports, producing a row for every duplicate of its cell.

    This shows all filed values, whereas `attach_variables` gives a single value or null.
    """
    cells = select_cell(filings, variable_map, variable_name)
    # AQE can split skewed keys on the cell side of an inner join, but not of an outer join.
    unmatched = lookup_join(
        reports, cells.select(*REPORT_KEY).distinct(), REPORT_KEY, "anti"
    )
    matched = lookup_join(reports, cells, REPORT_KEY, "inner")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def add_missing_columns(reports: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Add a typed null column for each study variable missing from the table."""
    existing_cols = set(reports.columns)
    missing_cols = {
        name: "string(NULL)" if name in ADDRESS_COLUMNS else "double(NULL)"
        for name in variables
        if name not in existing_cols
    }
    return (
        reports.select("*", *named_columns(**missing_cols)) if missing_cols else reports
    )


def to_form_table(wide: DataFrame, form: Form) -> DataFrame:
    """Select one form's wide rows in their output schema, where `year` is the folder year.

    Variables that the form doesn't define are appended as the last columns.
    """
    standard_cols = {*REPORT_KEY, *HEADER_FIELDS, *form.variables}
    extra_cols = [
        quoted(column) for column in wide.columns if column not in standard_cols
    ]
    return (
        add_missing_columns(wide, form.variables)
        .filter(F.col("form_version") == form.version)
        .selectExpr(
            "report",
            *HEADER_FIELDS,
            "folder_year AS year",
            *form.variables,
            *extra_cols,
        )
    )
