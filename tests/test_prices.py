import pytest

from tests.comparing import assert_same_rows
from wardledger.operators.prices import (
    analysis_sample,
    filter_attrition,
    filter_valid_prices,
)
from wardledger.sources.inline import create_inline_table

# Yields a discount factor of 0.6, revenue of 2 million and 200 discharges, so the price is 10,000.
DEFAULT_PANEL_ROW = {
    "beds": 100,
    "tot_charges": 10e6,
    "tot_discounts": 4e6,
    "ip_charges": 2e6,
    "icu_charges": 1e6,
    "ancillary_charges": 3e6,
    "tot_mcare_payment": 1.6e6,
    "tot_discharges": 500,
    "mcare_discharges": 300,
    "hvbp_payment": None,
    "hrrp_payment": None,
}


def make_panel_df(spark, *overrides: dict):
    rows = [
        {"provider_number": "010001", "year": 2012, **DEFAULT_PANEL_ROW, **override}
        for override in overrides
    ]
    schema = "provider_number STRING, year INT, " + ", ".join(
        f"{name} DOUBLE" for name in DEFAULT_PANEL_ROW
    )
    return create_inline_table(spark, [tuple(row.values()) for row in rows], schema)


def test_computes_price_and_components(spark):
    prices_df = filter_valid_prices(make_panel_df(spark, {}))
    components_df = prices_df.select(
        "discount_factor", "price_num", "price_denom", "price"
    )
    assert_same_rows(components_df, [(0.6, 2e6, 200.0, 10_000.0)])


@pytest.mark.parametrize(
    ("change", "outcome"),
    [
        ({"tot_charges": 0}, "missing"),
        ({"icu_charges": None}, "missing"),
        ({"beds": None, "tot_discharges": 300}, "missing"),
        ({"tot_discharges": 300}, "few_discharges"),
        ({"tot_discharges": 400 + 1e-10}, "few_discharges"),
        ({"tot_mcare_payment": 3.6e6}, "no_revenue"),
        ({"tot_mcare_payment": -16.4e6}, "high_price"),
        ({"beds": 30}, "few_beds"),
        ({"beds": 30.5, "tot_discharges": 400.001}, "kept"),
    ],
)
def test_filter_thresholds_are_exclusive(spark, change, outcome):
    panel_df = make_panel_df(spark, change)
    assert_same_rows(filter_attrition(panel_df), [(2012, outcome, 1, 1.0)])
    assert filter_valid_prices(panel_df).count() == (outcome == "kept")


def test_penalty_flag_is_set_when_net_payment_is_negative(spark):
    cases = [
        (None, None, 0, 0),
        (5.0, -5.0, 1, 0),
        (4.0, 5.0, 1, 1),
        (-1.0, None, 0, 1),
    ]
    panel_df = make_panel_df(
        spark,
        *[{"hvbp_payment": hvbp, "hrrp_payment": hrrp} for hvbp, hrrp, *_ in cases],
    )
    flags_df = filter_valid_prices(panel_df).select(
        "hvbp_payment", "hrrp_payment", "hrrp_penalty", "penalty"
    )
    assert_same_rows(flags_df, cases)


@pytest.mark.parametrize("drop_largest", [False, True])
def test_analysis_sample_excludes_hospitals_on_third_quartile_boundary(
    spark, drop_largest
):
    hospitals = [{"year": 2014, "beds": beds} for beds in (10, 40, 50, 60, 70, 80)]
    panel_df = make_panel_df(spark, *hospitals, {"beds": 999})
    sample_df = analysis_sample(panel_df, 2014, drop_largest=drop_largest)
    expected = [(40.0, 1, 1, 0), (50.0, 2, 0, 0), (60.0, 3, 0, 0), (80.0, 4, 0, 1)]
    actual_df = sample_df.select("beds", "bed_quart", "bed_size1", "bed_size4")
    assert_same_rows(actual_df, expected[:3] if drop_largest else expected)
