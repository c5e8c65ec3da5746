"""Extraction job: read the year folders and save one wide table of reports per form."""

import functools
import logging
import threading
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.forms import FILE_KINDS, Form, study_folders
from wardledger.operators.extraction import (
    ExtractionResult,
    attach_variables,
    extract_with_quarantine,
    to_form_table,
    select_report_header,
)
from wardledger.operators.input_audits import (
    ROW_COUNT_COLUMNS,
    find_incomplete_folders,
    find_invalid_dates,
    raise_if_any,
)
from wardledger.schemas import FOLDER_KEY
from wardledger.session import run_concurrently
from wardledger.sources.store import CSV, PARQUET, VersionedTable, Store
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import VariableMap

logger = logging.getLogger(__name__)


def get_wide_table(
    store: Store, form: Form, file_format: str = PARQUET
) -> VersionedTable:
    """Return a handle to a form's wide table in the given file format."""
    return store.table(f"wide_{form.version}" + ("_csv" if file_format == CSV else ""))


def _with_file_path(bad_lines: DataFrame, form: Form) -> DataFrame:
    paths = F.lit(
        [form.file_path(year, kind) for year in form.years for kind in FILE_KINDS]
    )
    folder_index = F.array_position(F.lit(list(form.years)), F.col("folder_year")) - 1
    file_position = folder_index * len(FILE_KINDS) + F.array_position(
        F.lit(list(FILE_KINDS)), F.col("file_kind")
    )
    path_col = F.element_at(paths, file_position.cast("int")).alias("file_path")
    return bad_lines.select(*FOLDER_KEY, path_col, "line_text")


class Extractor:
    """Saves the output tables for each of `forms`, sharing a single lazy scan of the cells.

    With `strict`, a malformed line, non-numeric value or unparseable date in any form raises
    `DataQualityError` before any table is overwritten.
    """

    def __init__(
        self,
        filings: Filings,
        variable_map: VariableMap,
        forms: Sequence[Form],
        store: Store,
        *,
        strict: bool = False,
    ):
        self._filings = filings.within(study_folders(forms))
        self._variable_map = variable_map.for_form(*(form.version for form in forms))
        self._store = store
        self._strict = strict
        self._scanning = threading.Lock()

    @functools.cached_property
    def _extraction(self) -> ExtractionResult:
        result = extract_with_quarantine(self._filings, self._variable_map)
        if self._strict:
            raise_if_any(result.bad_lines, "A line does not fit its file")
            raise_if_any(
                result.quarantine.filter("reason = 'junk'"),
                "A mapped cell holds no number",
            )
            find_invalid_dates(self._filings.headers, strict=True)
        return result

    def save(
        self, form: Form, file_formats: Sequence[str] = (PARQUET, CSV)
    ) -> DataFrame:
        """Save one form's wide table and return the saved data. A rerun overwrites all outputs.

        Also writes `quarantined_cells_<form>` (mapped cells with no usable value),
        `bad_lines_<form>` (malformed CSV lines with their file paths), and
        `folder_gaps_<form>` (year folders with no rows for at least one file kind).
        """
        with self._scanning:
            form_filter = F.col("form_version") == form.version
            result = ExtractionResult(
                *(df.filter(form_filter) for df in self._extraction)
            )
        variable_names = self._variable_map.for_form(form.version).names()
        # Filter before the join; filtering after it would still shuffle the other forms' variables.
        wide_df = attach_variables(
            select_report_header(self._filings.headers).filter(form_filter),
            result.variables,
        )
        wide_df = wide_df.drop(*set(self._variable_map.names()) - set(variable_names))

        def get_form_table(name: str) -> VersionedTable:
            return self._store.table(f"{name}_{form.version}")

        def save_wide_table(df: DataFrame) -> None:
            # Write each additional format from the previous output to avoid recomputation.
            for file_format in file_formats:
                df = get_wide_table(self._store, form, file_format).save(
                    df, file_format=file_format
                )

        run_concurrently(
            self._store.spark,
            lambda: save_wide_table(to_form_table(wide_df, form)),
            lambda: get_form_table("quarantined_cells").save(result.quarantine),
            lambda: get_form_table("bad_lines").save(
                _with_file_path(result.bad_lines, form)
            ),
            lambda: self._report_gaps(
                form, result.supplied, get_form_table("folder_gaps")
            ),
        )
        return get_wide_table(self._store, form, file_formats[0]).read()

    def _report_gaps(
        self, form: Form, supplied_folders: DataFrame, table: VersionedTable
    ) -> None:
        """Save and log incomplete folders, skipping those that extraction showed to be complete."""
        folders = study_folders([form])
        header_folders = (
            self._filings.within(folders).headers.select(*FOLDER_KEY).distinct()
        )
        folder_counts = Counter(
            map(
                tuple,
                header_folders.union(supplied_folders.select(*FOLDER_KEY)).collect(),
            )
        )
        unverified_folders = [folder for folder in folders if folder_counts[folder] < 2]
        for row in table.save(
            find_incomplete_folders(self._filings, unverified_folders)
        ).take(len(unverified_folders)):
            missing = ", ".join(
                column for column in ROW_COUNT_COLUMNS if row[column] == 0
            )
            logger.warning(
                "Folder %s of form %s has no %s", row.folder_year, form.version, missing
            )


def run_extraction(
    filings: Filings,
    variable_map: VariableMap,
    forms: Sequence[Form],
    store: Store,
    *,
    file_formats: Sequence[str] = (PARQUET, CSV),
    strict: bool = False,
) -> list[DataFrame]:
    """Extract the forms in a single scan and return their saved wide tables. See `Extractor`."""
    extractor = Extractor(filings, variable_map, forms, store, strict=strict)
    save_tasks = [
        functools.partial(extractor.save, form, file_formats) for form in forms
    ]
    return run_concurrently(store.spark, *save_tasks)
