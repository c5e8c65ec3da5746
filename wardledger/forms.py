"""Definitions and file layouts of the two cost report form versions."""

from collections.abc import Iterable
from dataclasses import dataclass

from wardledger.schemas import ADDRESS_COLUMNS, COMMON_FLOW_COLUMNS, PAYMENT_COLUMNS

# Each year folder contains one header file, one numeric cell file and one text cell file.
HEADER_KIND = "RPT"
NUMERIC_KIND = "NMRC"
ALPHA_KIND = "ALPHA"
FILE_KINDS = (HEADER_KIND, NUMERIC_KIND, ALPHA_KIND)

FOLDER_PREFIX = "HospitalFY"
FILE_NAME_TEMPLATES = tuple(f"{{prefix}}_{{year}}_{kind}.CSV" for kind in FILE_KINDS)

Folder = tuple[str, int]


@dataclass(frozen=True)
class Form:
    """A form version, with the years the study reads and its variables in table column order.

    `file_names` has one template per `FILE_KINDS` entry, with `{prefix}` and `{year}` placeholders.
    Files in `multiline_kinds` may contain quoted line breaks, so they are not splittable.
    """

    version: str
    file_prefix: str
    years: range
    variables: tuple[str, ...]
    folder_prefix: str = FOLDER_PREFIX
    root_prefix: str = ""
    file_names: tuple[str, ...] = FILE_NAME_TEMPLATES
    multiline_kinds: tuple[str, ...] = (ALPHA_KIND,)

    @property
    def root(self) -> str:
        """The name of the parent directory of this form's year folders."""
        return self.root_prefix + self.version

    def file_path(self, year: int, kind: str) -> str:
        """Return the file path for a year and file kind, relative to the raw data directory."""
        file_name = self.file_names[FILE_KINDS.index(kind)].format(
            prefix=self.file_prefix, year=year
        )
        return f"{self.root}/{self.folder_prefix}{year}/{file_name}"


FORM_1996 = Form(
    "v1996", "hosp", range(1998, 2012), ("beds", *COMMON_FLOW_COLUMNS, *ADDRESS_COLUMNS)
)
FORM_2010 = Form(
    "v2010", "hosp10", range(2010, 2018), (*FORM_1996.variables, *PAYMENT_COLUMNS)
)
FORMS = (FORM_1996, FORM_2010)


def study_folders(forms: Iterable[Form] = FORMS) -> list[Folder]:
    """Return the (form version, year) of every input folder in the study."""
    return [(form.version, year) for form in forms for year in form.years]
