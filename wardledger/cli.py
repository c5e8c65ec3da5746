"""The command line: `python -m wardledger <job> ...`, or `spark-submit` with `__main__.py`."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wardledger.forms import (
    ALPHA_KIND,
    FILE_KINDS,
    FILE_NAME_TEMPLATES,
    FOLDER_PREFIX,
    FORMS,
    Form,
)
from wardledger.operators.panel import STRICT_RULES, PanelRules
from wardledger.operators.prices import SAMPLE_YEAR
from wardledger.plans import deliveries
from wardledger.plans.analysis import LENIENT_STUDY, STRICT_STUDY, Variant, run_analysis
from wardledger.plans.extraction import run_extraction
from wardledger.plans.gate import OnFault
from wardledger.plans.panel import run_panel_build
from wardledger.plans.publication import publish_panel
from wardledger.plans.study import run_study
from wardledger.plans.vintages import run_vintages
from wardledger.session import create_session
from wardledger.sources.deliveries import read_delivery
from wardledger.sources.inputs import open_input, read_variable_map
from wardledger.sources.store import Store
from wardledger.sources.tables import read_table, stream_table
from wardledger.streaming import filings as filing_streams
from wardledger.streaming import lines as line_streams
from wardledger.streaming.sinks import await_termination

_FORM_VERSIONS = [form.version for form in FORMS]
_STREAMS = ("lines", "headers", "duplicates", "measures", "panel")


def _select_variant(options: argparse.Namespace) -> Variant:
    return LENIENT_STUDY if options.lenient else STRICT_STUDY


def _apply_day_limits(rules: PanelRules, options: argparse.Namespace) -> PanelRules:
    return replace(
        rules,
        max_total_days=options.max_total_days,
        full_year_days=options.full_year_days,
    )


def _build_forms(options: argparse.Namespace) -> list[Form]:
    """Both forms, with the years and names that the options give them."""
    years = dict(options.years or [])
    prefixes = dict(options.file_prefix or [])
    return [
        replace(
            form,
            years=years.get(form.version, form.years),
            file_prefix=prefixes.get(form.version, form.file_prefix),
            folder_prefix=options.folder_prefix,
            root_prefix=options.root_prefix,
            file_names=tuple(options.file_names),
            multiline_kinds=tuple(options.multiline),
        )
        for form in FORMS
    ]


def _build_read_options(options: argparse.Namespace) -> dict:
    return {
        "forms": _build_forms(options),
        "strict": options.strict,
        "on_fault": options.on_fault,
    }


def _form_setting(text: str) -> tuple[str, str]:
    version, _, value = text.partition("=")
    if version not in _FORM_VERSIONS or not value:
        raise argparse.ArgumentTypeError(
            f"expected FORM=VALUE, with one of {', '.join(_FORM_VERSIONS)}"
        )
    return version, value


def _form_years(text: str) -> tuple[str, range]:
    version, span = _form_setting(text)
    first, _, last = span.partition("-")
    return version, range(int(first), int(last or first) + 1)


def extract(options: argparse.Namespace, store: Store) -> None:
    """Save the wide table of each form, with its quarantined cells, bad lines and folder gaps."""
    forms = [
        form
        for form in _build_forms(options)
        if form.version in (options.form or _FORM_VERSIONS)
    ]
    filings, variable_map = open_input(store.spark, options.input, forms)
    run_extraction(filings, variable_map, forms, store, strict=options.strict)


def panel(options: argparse.Namespace, store: Store) -> None:
    """Extract both forms and save the hospital-year panel."""
    variant = _select_variant(options)
    forms = _build_forms(options)
    rules = _apply_day_limits(variant.rules, options)
    raw = open_input(store.spark, options.input, forms)
    run_panel_build(
        *raw, store, rules, variant.file_format, **_build_read_options(options)
    )


def publish(options: argparse.Namespace, store: Store) -> None:
    """Go from raw filings to the panel as CSV files at a fixed path, for other tools."""
    rules = _apply_day_limits(_select_variant(options).rules, options)
    reading = _build_read_options(options)
    paths = (options.input, options.to)
    publish_panel(store.spark, *paths, rules=rules, work_path=store.root, **reading)


def report(options: argparse.Namespace, store: Store) -> DataFrame:
    """Save every result table of the analysis, from the output of the panel job."""
    return run_analysis(store, _select_variant(options), sample_year=options.year)


def study(options: argparse.Namespace, store: Store) -> DataFrame:
    """Go from raw filings to the saved effect table; run it again to resume."""
    rules = _apply_day_limits(STRICT_RULES, options)
    reading = _build_read_options(options)
    return run_study(
        store.spark, options.input, store.root, rules, options.year, **reading
    )


def vintages(options: argparse.Namespace, store: Store) -> DataFrame:
    """Save the effect table as it stood before all deliveries and after each."""
    raw = open_input(store.spark, options.input)
    rules = _apply_day_limits(STRICT_RULES, options)
    lines = read_table(store.spark, options.input, "delivery_lines")
    return run_vintages(*raw, lines, store, rules, options.year).orderBy(
        "as_of", "estimator"
    )


def deliver(options: argparse.Namespace, store: Store) -> None:
    """Merge later deliveries into the extracted reports, and refresh the panel."""
    if options.delivered_on:
        lines = read_delivery(store.spark, options.input, options.delivered_on)
    else:
        lines = read_table(store.spark, options.input, "delivery_lines")
    deliveries.init_from_extraction(store, rebuild=options.rebuild)
    delivered = deliveries.ingest_deliveries(
        lines, read_variable_map(store.spark, options.input), store
    )
    deliveries.merge_deliveries(delivered, store)
    deliveries.refresh_panel(store, _apply_day_limits(STRICT_RULES, options))


def stream(options: argparse.Namespace, store: Store) -> None:
    """Keep a saved table current as Parquet files arrive in one of the input tables."""
    interval = options.interval

    def arriving(table: str) -> DataFrame:
        return stream_table(store.spark, options.input, table)

    if options.table == "lines":
        await_termination(
            line_streams.ingest_lines(arriving("delivery_lines"), store, interval)
        )
    elif options.table == "headers":
        await_termination(
            line_streams.track_latest_headers(
                arriving("delivery_lines"), store, interval
            )
        )
    elif options.table == "duplicates":
        await_termination(
            filing_streams.flag_duplicate_filings(
                arriving("report_headers"), store, interval
            )
        )
    elif options.table == "measures":
        filings, variable_map = open_input(store.spark, options.input)
        filings = replace(filings, numeric_cells=arriving("numeric_cells"))
        await_termination(
            filing_streams.assemble_measures(filings, variable_map, store, interval)
        )
    else:
        filings, variable_map = open_input(store.spark, options.input)
        filings = replace(filings, headers=arriving("report_headers"))
        await_termination(
            filing_streams.maintain_panel(
                filings, variable_map, store, interval=interval
            )
        )


def expired(options: argparse.Namespace, store: Store) -> None:
    """Print the data folders that only older versions need, one per line. Nothing is removed."""
    for table in store.tables():
        for folder in table.expired_folders(options.keep_versions):
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardledger", description="Hospital cost report jobs."
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(job: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=shared
        )
        command.add_argument(
            "--output", required=True, help="folder of the saved tables"
        )
        command.set_defaults(job=job)
        return command

    source, limits, variant, year = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument(
        "--input", required=True, help="folder of Parquet tables or year folders"
    )
    limits.add_argument(
        "--max-total-days",
        type=int,
        default=STRICT_RULES.max_total_days,
        help="reports that together cover fewer days are summed",
    )
    limits.add_argument(
        "--full-year-days",
        type=int,
        default=STRICT_RULES.full_year_days,
        help="a primary report must cover more days",
    )
    variant.add_argument(
        "--lenient", action="store_true", help="use the lenient rules and CSV"
    )
    year.add_argument(
        "--year", type=int, default=SAMPLE_YEAR, help="year of the cross-section"
    )

    raw = argparse.ArgumentParser(add_help=False, parents=[source])
    raw.add_argument(
        "--strict", action="store_true", help="fail on bad lines, numbers or dates"
    )
    raw.add_argument(
        "--years",
        action="append",
        type=_form_years,
        help="folder years, as in v2010=2010-2020",
    )
    raw.add_argument(
        "--folder-prefix", default=FOLDER_PREFIX, help="start of a year folder's name"
    )
    raw.add_argument(
        "--file-prefix", action="append", type=_form_setting, help="as in v2010=hosp10"
    )
    raw.add_argument(
        "--root-prefix", default="", help="start of a form's folder name, as in raw_"
    )
    raw.add_argument(
        "--file-names",
        nargs=3,
        default=FILE_NAME_TEMPLATES,
        metavar=FILE_KINDS,
        help="may hold {year}",
    )
    raw.add_argument(
        "--multiline",
        nargs="*",
        choices=FILE_KINDS,
        default=[ALPHA_KIND],
        help="the kinds of file that may hold quoted line breaks",
    )
    gated = argparse.ArgumentParser(add_help=False, parents=[raw])
    gated.add_argument(
        "--on-fault",
        type=OnFault,
        choices=list(OnFault),
        default=OnFault.CONTINUE,
        help="at a bad date or junk number: read it as null, stop, or set its report aside",
    )

    command = add(extract, raw)
    command.add_argument(
        "--form", action="append", choices=_FORM_VERSIONS, help="default: both"
    )
    add(panel, gated, variant, limits)
    command = add(publish, gated, variant, limits)
    command.add_argument("--to", required=True, help="folder for the panel's CSV files")
    add(report, variant, year)
    add(study, gated, limits, year)
    add(vintages, source, limits, year)
    command = add(deliver, source, limits)
    command.add_argument(
        "--delivered-on",
        type=datetime.date.fromisoformat,
        help="read the input as one day's year folders, not as a delivery_lines table",
    )
    command.add_argument(
        "--rebuild", action="store_true", help="take up a newer extraction"
    )
    add(expired).add_argument(
        "--keep-versions", type=int, required=True, help="newest per table"
    )
    command = add(stream, source)
    command.add_argument("table", choices=_STREAMS)
    command.add_argument(
        "--interval", help="keep polling, such as '5 minutes'; default: catch up"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, and print its summary if it has one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardledger").setLevel(logging.INFO)
    summary = options.job(options, Store(create_session(), options.output))
    if summary is not None:
        summary.show(1000, truncate=False)
