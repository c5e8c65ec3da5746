"""Small synthetic dataset with every kind of data quality issue, at far higher rates than real filings."""

import datetime
import random

from tests.building import make_cell, make_delivery, header, make_delivery_line
from wardledger.sources.variable_map import STANDARD_MAP

_FORM_FOLDERS = [
    ("v1996", 1997),
    ("v1996", 2011),
    ("v2010", 2011),
    ("v2010", 2012),
    ("v2010", 2013),
]
_EDGE_CASE_NUMBERS = [None, "", " ", "N/A", "NaN", "1e999", "1,250", "5d", "0", "-0.0"]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "ql",
    " QL ",
    "Zé",
    '"A", B\\',
    "two\r\nlines",
    "01234",
]
_BAD_DATES = [None, "", "02/30/2012", "2012-06-30", " 1/5/2012"]
_RANGES = {
    "beds": (29, 45),
    "tot_charges": (9e6, 2e7),
    "tot_discharges": (380, 900),
    "mcare_discharges": (295, 305),
    "tot_mcare_payment": (0, 2e6),
    "tot_discounts": (-4e6, 4e6),
    "hvbp_payment": (-3, 6),
    "hrrp_payment": (-3, 3),
}


def _generate_report_rows(rng: random.Random, report_id: int) -> list[dict]:
    form, folder = _FORM_FOLDERS[report_id % len(_FORM_FOLDERS)]
    provider = rng.choices(
        ["chain", None, "", f"{rng.randrange(260):06d}"], [33, 1, 1, 65]
    )[0]
    end = datetime.date(
        rng.choice([2011, 2012, 2012, 2012, 2013]), rng.choice([6, 12]), 30
    )
    start = end - datetime.timedelta(
        rng.choice([-20, 0, 184, 185, 360, 361, 365, 365, 365])
    )
    dates = [
        (
            rng.choice(_BAD_DATES)
            if rng.random() < 0.02
            else f"{day.month}/{day.day}/{day.year}"
        )
        for day in (start, end)
    ]
    n_copies = rng.choices([0, 1, 2, 3], [1, 16, 2, 1])[0]
    rows = [header(report_id, provider, *dates, form, folder)] * n_copies
    if rng.random() < 0.05:
        rows.append(
            header(report_id, "refiled", form=form, folder=folder, proc_dt=None)
        )
    for entry in STANDARD_MAP.for_form(form).entries:
        name = entry.variable_name
        for _ in range(rng.choices([0, 1, 2], [1, 60, 2])[0]):
            amount = rng.randint(*map(int, _RANGES.get(name, (1e6, 3e6))))
            text = (
                rng.choice(_EDGE_CASE_NUMBERS)
                if rng.random() < 0.02
                else f" {amount:+.2f}"
            )
            text = (
                rng.choice(_EDGE_CASE_TEXTS) if entry.cell_source == "alpha" else text
            )
            rows += [make_cell(report_id, name, text, form, folder)] * rng.choice(
                [1] * 9 + [2]
            )
    return rows


def generate_edge_case_rows(seed: int = 0, reports: int = 400) -> list[dict]:
    """Generate shuffled raw rows and three deliveries, skewed so one provider has a third of the reports."""
    rng = random.Random(seed)
    rows = [
        row
        for report_id in range(reports)
        for row in _generate_report_rows(rng, report_id)
    ]
    for index, delivery_date in enumerate(["2020-01-17", "2020-04-16", "2020-07-20"]):
        report_ids = rng.sample(
            range(reports * 4 // 5, reports * 11 // 10), reports // 8
        )
        lines = make_delivery(
            delivery_date,
            [
                row
                for report_id in report_ids
                for row in _generate_report_rows(rng, report_id)
            ],
        )
        rows += [
            *lines,
            make_delivery_line(
                index, delivery_date, lines[0]["file_path"], '1,"unclosed'
            ),
        ]
    rng.shuffle(rows)
    return rows
