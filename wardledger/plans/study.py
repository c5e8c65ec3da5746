"""Resumable end-to-end study pipeline, from raw filings to the saved effect table."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.forms import FORMS, Form, study_folders
from wardledger.functions.sql import named_columns
from wardledger.operators.panel import STRICT_RULES, PanelRules
from wardledger.operators.prices import SAMPLE_YEAR, analysis_sample
from wardledger.plans.analysis import STRICT_STUDY, save_effect_table
from wardledger.plans.extraction import Extractor, get_wide_table
from wardledger.plans.gate import (
    FAULTS_TABLE,
    OnFault,
    get_accepted_filings,
    inspect_filings,
)
from wardledger.plans.panel import get_panel_table, save_panel
from wardledger.session import run_concurrently
from wardledger.sources.filesystem import Directory
from wardledger.sources.inputs import compute_input_fingerprint, open_input
from wardledger.sources.store import PARQUET, VersionedTable, Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that saves one table, with a column to sum as its control total."""

    name: str
    output: VersionedTable
    control_column: str
    run: Callable[[], object]

    def complete(self, progress_dir: Directory, *dependencies: object) -> int:
        """Run the stage unless it already finished with the same inputs; return the output version.

        The completion marker's name includes a hash of the dependencies and the output version,
        so it is invalidated when inputs or parameters change or another job overwrites the output.
        """
        input_hash = hashlib.sha256(repr(dependencies).encode()).hexdigest()[:16]

        def get_marker_name(version: int) -> str:
            return f"{self.name}-{input_hash}-{version}.finished"

        version = self.output.version()
        if version and progress_dir.contains(get_marker_name(version)):
            logger.info("Stage %s has already finished", self.name)
            return version
        logger.info("Running stage %s", self.name)
        self.run()
        version = self.output.version()
        progress_dir.publish_text(get_marker_name(version), self.output.path)
        return version

    def summary(self) -> DataFrame:
        """Return a single row with the saved output's row count and control total."""
        totals = named_columns(
            row_count="count(*)", control_total=f"sum({self.control_column})"
        )
        return self.output.read().agg(F.lit(self.name).alias("stage"), *totals)


def run_study(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: PanelRules = STRICT_RULES,
    sample_year: int = SAMPLE_YEAR,
    *,
    forms: Sequence[Form] = FORMS,
    strict: bool = False,
    on_fault: OnFault = OnFault.CONTINUE,
) -> DataFrame:
    """Run the five stages, each reading the saved upstream outputs, and return a summary.

    To resume an interrupted run, call again with the same arguments: completed stages are skipped
    and partial output is never read. The result has `stage`, `row_count` and `control_total`.
    `forms` can override each form's years and file names. With `strict`, malformed input fails the
    job. `on_fault` configures the quality gate, which runs first and is skipped for input that has
    already passed it.
    """
    filings, variable_map = open_input(spark, input_path, forms)
    store = Store(spark, output_path)
    progress_dir = Directory(spark, store.path("progress"))
    fingerprint = compute_input_fingerprint(spark, input_path, forms)
    input_signature = (
        fingerprint,
        sorted(variable_map.entries),
        *forms,
        strict,
        str(on_fault),
    )
    if on_fault != OnFault.CONTINUE:
        filings = filings.within(study_folders(forms))
        validate = partial(inspect_filings, filings, variable_map, store, on_fault)
        Stage("quality_gate", store.table(FAULTS_TABLE), "report", validate).complete(
            progress_dir, input_signature
        )
        filings = get_accepted_filings(filings, store, on_fault)
    extractor = Extractor(filings, variable_map, forms, store, strict=strict)

    extraction_stages = [
        Stage(
            f"extract_{form.version}",
            get_wide_table(store, form),
            "tot_charges",
            partial(extractor.save, form, [PARQUET]),
        )
        for form in forms
    ]
    panel_stage = Stage(
        "build_panel",
        get_panel_table(store, rules),
        "tot_charges",
        lambda: save_panel(store, rules),
    )
    sample_table = store.table("analysis_sample")
    sample_stage = Stage(
        "analysis_sample",
        sample_table,
        "price",
        lambda: sample_table.save(
            analysis_sample(panel_stage.output.read(), sample_year)
        ),
    )
    effects_stage = Stage(
        "ate_table",
        STRICT_STUDY.result_table(store, STRICT_STUDY.effect_table),
        "ate",
        lambda: save_effect_table(sample_table.read(), store),
    )

    wide_versions = run_concurrently(
        spark,
        *[
            partial(stage.complete, progress_dir, input_signature)
            for stage in extraction_stages
        ],
    )
    panel_version = panel_stage.complete(progress_dir, wide_versions, rules)
    sample_version = sample_stage.complete(
        progress_dir, rules, panel_version, sample_year
    )
    effects_stage.complete(progress_dir, sample_version)

    stages = [*extraction_stages, panel_stage, sample_stage, effects_stage]
    return reduce(DataFrame.unionByName, (stage.summary() for stage in stages))
