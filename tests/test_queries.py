"""Tests for queries that have a reference SQL implementation."""

import inspect

import pytest

from tests.awkward import generate_edge_case_rows
from tests.building import make_cell, header, write_tables, write_year_folders
from tests.comparing import assert_same_rows
from wardledger.queries import (
    audits,
    study,
)
from wardledger.queries.statements import has_sql

pytestmark = pytest.mark.usefixtures("shared_panels")


def discover_query_params(*modules) -> list:
    return [
        pytest.param(query, id=name)
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and has_sql(name)
    ]


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="module")
def both_layouts(tmp_path_factory) -> tuple[str, str]:
    """Write the same rows as year folders and as tables, including bad data outside the study years."""
    rows = [
        row for row in generate_edge_case_rows() if row["table"] != "delivery_lines"
    ]
    rows += [
        header(1, end="PENDING", folder=2018),
        make_cell(2, "beds", "N/A", folder=2018),
    ] * 2
    root = tmp_path_factory.mktemp("layouts")
    return write_year_folders(root / "folders", rows), write_tables(
        root / "tables", rows
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.cell_address_catalog,
        audits.report_cell_profile,
        audits.approx_worksheet_profile,
        audits.orphan_cell_audit,
        audits.repeated_cell_audit,
        audits.invalid_measure_audit,
        audits.invalid_date_audit,
    ],
)
def test_audits_scan_all_year_folders(spark, both_layouts, query):
    # Approximate percentiles vary slightly with row order; counts are compared exactly.
    tolerance = 0.05 if query is audits.approx_worksheet_profile else 0
    assert_same_rows(*(query(spark, layout) for layout in both_layouts), tolerance)
