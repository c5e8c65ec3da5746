"""Publishing job: build the panel from raw year folders and write it as CSV to a given path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardledger.forms import FORMS, Form, study_folders
from wardledger.operators.harmonization import harmonize, union_forms
from wardledger.operators.panel import (
    LENIENT_RULES,
    PanelRules,
    build_panel,
    sort_panel,
)
from wardledger.plans.extraction import run_extraction
from wardledger.plans.gate import OnFault, apply_quality_gate
from wardledger.sources.inputs import read_filings, read_variable_map
from wardledger.sources.published import check_destination, publish_csv
from wardledger.sources.sizing import create_sized_session
from wardledger.sources.store import PARQUET, Store
from wardledger.sources.variable_map import VariableMap


def publish_panel(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    forms: Sequence[Form] = FORMS,
    rules: PanelRules = LENIENT_RULES,
    *,
    variable_map: VariableMap | None = None,
    work_path: str | None = None,
    strict: bool = False,
    on_fault: OnFault = OnFault.CONTINUE,
) -> DataFrame:
    """Publish the panel sorted by provider and year, and return it read back from `output_path`.

    `forms` specifies the years to read and the folder and file names. `variable_map` defaults to
    the map in `input_path`. The wide tables are written to `work_path` (default
    `<output_path>.work`), along with tables of malformed records and missing or incomplete
    folders; see `Extractor.save`. A rerun fully replaces the panel at `output_path`.
    """
    check_destination(spark, output_path)
    spark = create_sized_session(spark, input_path, forms)
    store = Store(spark, work_path or f"{output_path.rstrip('/')}.work")
    variable_map = variable_map or read_variable_map(spark, input_path)
    filings = read_filings(spark, input_path, forms).within(study_folders(forms))
    filings = apply_quality_gate(filings, variable_map, store, on_fault)
    wide_dfs = run_extraction(
        filings, variable_map, forms, store, file_formats=[PARQUET], strict=strict
    )
    reports = harmonize(union_forms(dict(zip(forms, wide_dfs, strict=True))))
    return publish_csv(sort_panel(build_panel(reports, rules)), output_path)
