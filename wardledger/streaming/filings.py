"""Streaming queries over report headers and cells.

Hospitals can file years late, and a late report must still update its year, so these queries use
no watermark. Their state is one small row per report or hospital-year and is never evicted. For
large state, use the RocksDB state store (`spark.sql.streaming.stateStore.providerClass`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.forms import study_folders
from wardledger.functions.periods import period_days
from wardledger.functions.sql import named_columns, quoted
from wardledger.operators.extraction import (
    attach_variables,
    select_mapped_cells,
    pivot_cells,
    select_report_header,
)
from wardledger.operators.harmonization import (
    parse_study_headers,
    harmonize,
    parse_dates,
)
from wardledger.operators.joins import broadcast_if_small, lookup_join
from wardledger.operators.panel import (
    STRICT_RULES,
    UNIQUE,
    PanelRules,
    build_panel,
    select_passthrough_reports,
)
from wardledger.schemas import FOLDER_KEY, HOSPITAL_YEAR_KEY, PANEL_KEY, REPORT_KEY
from wardledger.sources.buckets import bucket_id, prune_buckets, materialize_bucketed
from wardledger.sources.scratch import materialize
from wardledger.sources.store import Store
from wardledger.sources.tables import NUMERIC, Filings
from wardledger.sources.variable_map import VariableMap
from wardledger.streaming.sinks import start, start_upsert_stream

DUPLICATE_FILINGS = "duplicate_filings"
REPORT_MEASURES = "report_measures"
LIVE_REPORTS = "live_reports"
LIVE_PANEL = "live_panel"


def flag_duplicate_filings(
    headers_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts hospital-years with multiple reports into `duplicate_filings`."""
    duplicates_df = (
        parse_study_headers(headers_df)
        .dropna(subset=list(HOSPITAL_YEAR_KEY))
        .withColumn("days", period_days())
        .groupBy(*HOSPITAL_YEAR_KEY)
        .agg(
            *named_columns(
                total_reports="count(*)",
                total_days=STRICT_RULES.guard("sum(days)", "days"),
                last_end="max(fy_end)",
            )
        )
        .filter("total_reports > 1")
    )
    return start_upsert_stream(
        duplicates_df, HOSPITAL_YEAR_KEY, store, DUPLICATE_FILINGS, interval
    )


def assemble_measures(
    filings: Filings,
    variable_map: VariableMap,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each report's numeric variables into `report_measures`.

    `filings.numeric_cells` must be a stream. A late-arriving cell populates its variable, and a
    conflicting value sets it to null permanently. Reports without a header are excluded.
    """
    filings = filings.within(study_folders())
    variable_map = variable_map.for_source(NUMERIC)
    header_keys_df = (
        select_report_header(filings.headers).select(*REPORT_KEY).distinct()
    )
    header_keys_df = materialize_bucketed(header_keys_df, REPORT_KEY)

    # Update mode allows only one aggregation, so each report's state holds all of its variables.
    def unique_value_sql(index: int) -> str:
        min_sql, max_sql = (
            f"{agg}(value) FILTER (WHERE variable_index = {index})"
            for agg in ("min", "max")
        )
        return f"if({min_sql} = {max_sql}, {min_sql}, NULL)"

    def drop_orphan_reports(batch_df: DataFrame) -> DataFrame:
        batch_df = materialize(batch_df)
        return lookup_join(
            batch_df,
            prune_buckets(header_keys_df, batch_df, REPORT_KEY),
            REPORT_KEY,
            "semi",
        )

    agg_exprs = named_columns(
        **{
            name: unique_value_sql(index)
            for index, name in enumerate(variable_map.names())
        }
    )
    cells_df = select_mapped_cells(filings.numeric_cells, variable_map, NUMERIC)
    measures_df = cells_df.groupBy("report", *FOLDER_KEY).agg(*agg_exprs)
    measures_df = measures_df.select(*REPORT_KEY, *map(quoted, variable_map.names()))
    return start_upsert_stream(
        measures_df, REPORT_KEY, store, REPORT_MEASURES, interval, drop_orphan_reports
    )


def maintain_panel(
    filings: Filings,
    variable_map: VariableMap,
    store: Store,
    rules: PanelRules = STRICT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates `live_panel`. `filings.headers` must be a stream.

    The cells are pivoted once. Each micro-batch appends its reports to `live_reports` and
    recomputes the affected hospital-years from all of their reports. Storing reports in a table
    instead of per-key state lets a large chain's year be split across many tasks. Variables and
    reports are bucketed by key, so a small batch reads only the Parquet pages containing its keys.
    """
    filings = filings.within(study_folders())
    variables_df = materialize_bucketed(pivot_cells(filings, variable_map), REPORT_KEY)
    reports_table = store.table(LIVE_REPORTS)
    panel_table = store.table(LIVE_PANEL)
    harmonized_df = harmonize(
        attach_variables(select_report_header(filings.headers), variables_df)
    )
    panel_table.create(
        select_passthrough_reports(
            harmonized_df.withColumn("rule", F.lit(UNIQUE))
        ).schema.toNullable()
    )

    def process_batch(headers_df: DataFrame, batch_id: int) -> None:
        # An interrupted batch is replayed on restart, so check its ID to keep the append idempotent.
        if reports_table.note("batch_id") != batch_id:
            batch_variables_df = prune_buckets(variables_df, headers_df, REPORT_KEY)
            new_reports_df = harmonize(attach_variables(headers_df, batch_variables_df))
            reports_table.append(
                new_reports_df.select("*", bucket_id(HOSPITAL_YEAR_KEY)),
                notes={"batch_id": batch_id},
            )
        affected_keys_df = broadcast_if_small(
            parse_dates(headers_df).select(*HOSPITAL_YEAR_KEY).distinct()
        )
        candidates_df = prune_buckets(
            reports_table.read(), affected_keys_df, HOSPITAL_YEAR_KEY
        )
        updates_df = build_panel(
            lookup_join(candidates_df, affected_keys_df, HOSPITAL_YEAR_KEY, "semi"),
            rules,
        )
        panel_table.upsert(
            updates_df, PANEL_KEY, touched=affected_keys_df.toDF(*PANEL_KEY)
        )

    writer = select_report_header(filings.headers).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, store, LIVE_PANEL, interval)
