"""Mappings from named variables to their worksheet cells on each form."""

from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.schemas import VARIABLE_COLUMNS
from wardledger.sources.inline import create_inline_table
from wardledger.sources.tables import CELL_SOURCES

# A variable map is configuration data. This limit keeps it safe to collect and broadcast.
MAX_MAP_ENTRIES = 10_000


class MappedCell(NamedTuple):
    """The cell address of one variable on one form. Codes are strings and must match exactly."""

    form_version: str
    variable_name: str
    cell_source: str
    wksht_cd: str
    line_num: str
    clmn_num: str


class VariableMap:
    """A validated list of mapped cells. Multiple variables may share an address.

    A map with more than `max_entries` entries is rejected, never truncated. Increase the limit
    to allow a larger map.
    """

    def __init__(
        self, entries: Iterable[MappedCell], max_entries: int = MAX_MAP_ENTRIES
    ):
        self.entries = tuple(dict.fromkeys(MappedCell(*entry) for entry in entries))
        if len(self.entries) > max_entries:
            raise ValueError(f"A variable map may have at most {max_entries} entries")
        self._check()

    def _check(self) -> None:
        source_by_variable = {}
        address_counts = Counter(
            (entry.form_version, entry.variable_name) for entry in self.entries
        )
        for entry in self.entries:
            name = entry.variable_name
            if None in entry or entry.cell_source not in CELL_SOURCES:
                raise ValueError(f"Incomplete entry or unknown cell source: {entry}")
            if address_counts[entry.form_version, name] > 1:
                raise ValueError(
                    f"{name} has several addresses on form {entry.form_version}"
                )
            if (
                source_by_variable.setdefault(name, entry.cell_source)
                != entry.cell_source
            ):
                raise ValueError(f"{name} is numeric on one form and text on another")

    @classmethod
    def from_frame(
        cls, df: DataFrame, max_entries: int = MAX_MAP_ENTRIES
    ) -> "VariableMap":
        """Load a map from a DataFrame with the `MappedCell` columns; raise if it is too large."""
        rows = df.select(*MappedCell._fields).take(max_entries + 1)
        if len(rows) > max_entries:
            raise ValueError(f"A variable map may have at most {max_entries} entries")
        return cls(sorted(rows, key=str), max_entries)

    def names(self) -> list[str]:
        """Return the distinct variable names in `VARIABLE_COLUMNS` order, then any others."""
        names = dict.fromkeys(entry.variable_name for entry in self.entries)
        standard_names = [name for name in VARIABLE_COLUMNS if name in names]
        return standard_names + [name for name in names if name not in VARIABLE_COLUMNS]

    def sources(self) -> list[str]:
        """Return the cell sources referenced by the map."""
        used_sources = {entry.cell_source for entry in self.entries}
        return [source for source in CELL_SOURCES if source in used_sources]

    def only(self, names: Iterable[str]) -> "VariableMap":
        """Filter the map to the given variables."""
        selected_names = set(names)
        return self._where(lambda entry: entry.variable_name in selected_names)

    def for_form(self, *versions: str) -> "VariableMap":
        """Filter the map to the given form versions."""
        return self._where(lambda entry: entry.form_version in versions)

    def for_source(self, source: str) -> "VariableMap":
        """Filter the map to one cell source, numeric or alpha."""
        return self._where(lambda entry: entry.cell_source == source)

    def _where(self, predicate: Callable[[MappedCell], bool]) -> "VariableMap":
        return VariableMap(filter(predicate, self.entries), len(self.entries))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the map as a broadcast DataFrame; `variable_index` indexes into `names()`."""
        index_by_name = {name: index for index, name in enumerate(self.names())}
        rows = [(*entry, index_by_name[entry.variable_name]) for entry in self.entries]
        schema = (
            "".join(f"{field} STRING, " for field in MappedCell._fields)
            + "variable_index INT"
        )
        return F.broadcast(create_inline_table(spark, rows, schema))


# Worksheet, line and column of each study variable on the 1996 and 2010 forms.
_STANDARD_ADDRESSES = (
    ("beds", "numeric", "S300001 01200 0100", "S300001 01400 00200"),
    ("tot_charges", "numeric", "G300000 00100 0100", "G300000 00100 00100"),
    ("tot_discounts", "numeric", "G300000 00200 0100", "G300000 00200 00100"),
    ("tot_operating_exp", "numeric", "G300000 00400 0100", "G300000 00400 00100"),
    ("ip_charges", "numeric", "G200000 00100 0100", "G200000 00100 00100"),
    ("icu_charges", "numeric", "G200000 01500 0100", "G200000 01600 00100"),
    ("ancillary_charges", "numeric", "G200000 01700 0100", "G200000 01800 00100"),
    ("tot_discharges", "numeric", "S300001 00100 1500", "S300001 00100 01500"),
    ("mcare_discharges", "numeric", "S300001 00100 1300", "S300001 00100 01300"),
    ("mcaid_discharges", "numeric", "S300001 00100 1400", "S300001 00100 01400"),
    ("tot_mcare_payment", "numeric", "E00A18A 01600 0100", "E00A18A 05900 00100"),
    ("secondary_mcare_payment", "numeric", "E00A18A 01700 0100", "E00A18A 06000 00100"),
    ("street", "alpha", "S200000 00100 0100", "S200001 00100 00100"),
    ("city", "alpha", "S200000 00101 0100", "S200001 00200 00100"),
    ("state", "alpha", "S200000 00101 0200", "S200001 00200 00200"),
    ("zip", "alpha", "S200000 00101 0300", "S200001 00200 00300"),
    ("county", "alpha", "S200000 00101 0400", "S200001 00200 00400"),
    ("hvbp_payment", "numeric", None, "E00A18A 07093 00100"),
    ("hrrp_payment", "numeric", None, "E00A18A 07094 00100"),
)

# Default for input that has no variable map, such as year folders of CSV files.
STANDARD_MAP = VariableMap(
    MappedCell(version, name, source, *address.split())
    for name, source, address_1996, address_2010 in _STANDARD_ADDRESSES
    for version, address in (("v1996", address_1996), ("v2010", address_2010))
    if address
)
