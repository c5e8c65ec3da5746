"""Schemas, keys and column groups for the raw files and derived tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Report numbers are assigned independently per form and may be reused in a later year folder.
FOLDER_KEY = ("form_version", "folder_year")
REPORT_KEY = (*FOLDER_KEY, "report")
CELL_ADDRESS = ("wksht_cd", "line_num", "clmn_num")
CELL_KEY = (*REPORT_KEY, *CELL_ADDRESS)

# The fiscal year is `fyear` on a report and `year` in the panel.
HOSPITAL_YEAR_KEY = ("provider_number", "fyear")
PANEL_KEY = ("provider_number", "year")

DATE_COLUMNS = ("fy_start", "fy_end", "date_processed", "date_created")
ADDRESS_COLUMNS = ("street", "city", "state", "zip", "county")

# Flow measures accumulate over a reporting period, unlike the bed count.
COMMON_FLOW_COLUMNS = (
    "tot_charges",
    "tot_discounts",
    "tot_operating_exp",
    "ip_charges",
    "icu_charges",
    "ancillary_charges",
    "tot_discharges",
    "mcare_discharges",
    "mcaid_discharges",
    "tot_mcare_payment",
    "secondary_mcare_payment",
)
# The quality bonus or penalty (HVBP) and readmission penalty (HRRP), only on the 2010 form.
PAYMENT_COLUMNS = ("hvbp_payment", "hrrp_payment")
FLOW_COLUMNS = (*COMMON_FLOW_COLUMNS, *PAYMENT_COLUMNS)
MEASURE_COLUMNS = ("beds", *FLOW_COLUMNS)
VARIABLE_COLUMNS = (*MEASURE_COLUMNS, *ADDRESS_COLUMNS)

REPORT_COLUMNS = (
    *REPORT_KEY,
    "provider_number",
    "npi",
    "status",
    "fyear",
    *DATE_COLUMNS,
    *VARIABLE_COLUMNS,
)

# The fields of a report file after the report number, in file order.
HEADER_TEXT_FIELDS = (
    "prvdr_ctrl_type_cd",
    "prvdr_num",
    "npi",
    "rpt_stus_cd",
    "fy_bgn_dt",
    "fy_end_dt",
    "proc_dt",
    "initl_rpt_sw",
    "last_rpt_sw",
    "trnsmtl_num",
    "fi_num",
    "adr_vndr_cd",
    "fi_creat_dt",
    "util_cd",
    "npr_dt",
    "spec_ind",
    "fi_rcpt_dt",
)


def _fields(names: Iterable[str], data_type: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_REPORT_NUMBER_FIELD = StructField("rpt_rec_num", LongType())
_FOLDER_FIELDS = [
    StructField("form_version", StringType()),
    StructField("folder_year", IntegerType()),
]

HEADER_FILE_SCHEMA = StructType(
    [_REPORT_NUMBER_FIELD, *_fields(HEADER_TEXT_FIELDS, StringType())]
)
CELL_FILE_SCHEMA = StructType(
    [_REPORT_NUMBER_FIELD, *_fields((*CELL_ADDRESS, "itm_val_num"), StringType())]
)

INPUT_SCHEMAS = {
    "report_headers": StructType([*HEADER_FILE_SCHEMA, *_FOLDER_FIELDS]),
    "numeric_cells": StructType([*CELL_FILE_SCHEMA, *_FOLDER_FIELDS]),
    "alpha_cells": StructType([*CELL_FILE_SCHEMA, *_FOLDER_FIELDS]),
    "variable_map": StructType(
        _fields(
            ("form_version", "variable_name", "cell_source", *CELL_ADDRESS),
            StringType(),
        )
    ),
    "delivery_lines": StructType(
        [
            StructField("line_id", LongType()),
            StructField("delivered_on", DateType()),
            *_fields(("file_path", "line_text"), StringType()),
        ]
    ),
}
