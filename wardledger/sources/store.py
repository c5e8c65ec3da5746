"""Versioned tables with atomic commits, so an interrupted write cannot corrupt them.

Every write goes to a new folder of plain Parquet or CSV files. The folder becomes part of the
table only when a small JSON commit file that references it is published:

    <table>/data/<id>/...               the data files of one write
    <table>/commits/00000001.json       the folders that make up version 1
    <table>/current.txt                 for a CSV table, a pointer to its current data folder

Readers therefore never see a partial write, a rerun replaces a table without deleting any files,
and an upsert writes only the changed rows. Each table supports a single writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardledger.errors import TableNotSavedError
from wardledger.functions.sql import quoted
from wardledger.sources.buckets import BUCKET_COLUMN, create_bucket_writer
from wardledger.sources.filesystem import Directory
from wardledger.sources.stage_csv import read_csv, write_csv

PARQUET = "parquet"
CSV = "csv"

CURRENT_POINTER_FILE = "current.txt"

# Compaction threshold. Each change adds files for readers to open, so this many changes of one
# generation are compacted into one of the next. This keeps write amplification logarithmic.
MAX_CHANGES = 16

_VERSION_FIELD = StructField("_version", LongType())


@dataclass(frozen=True)
class Commit:
    """One table version: a base snapshot, plus the rows added and keys replaced since then.

    `generations` maps each compacted folder to its compaction level.
    """

    version: int
    schema: dict
    file_format: str = PARQUET
    base: str | None = None
    additions: list[str] = field(default_factory=list)
    replaced_keys: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    generations: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """The data folders referenced by this version."""
        return list(
            dict.fromkeys(
                filter(None, [self.base, *self.additions, *self.replaced_keys])
            )
        )


class VersionedTable:
    """A versioned table stored in one folder. `notes` are job-defined commit metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Directory(spark, posixpath.join(path, "commits"))

    def version(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        commit = self._latest()
        return commit.version if commit else None

    def note(self, name: str) -> Any:
        """Return a metadata value from the latest commit, or None if it is not set."""
        commit = self._latest()
        return commit.notes.get(name) if commit else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of `version` (default: latest). Later writes do not affect it."""
        commit = (
            self._latest() if version is None else self._load(_commit_filename(version))
        )
        if commit is None:
            raise TableNotSavedError(f"No finished table at {self.path}")
        return self._rows(commit)

    def data_folders(self) -> list[str]:
        """Return the latest version's data folders. Any others under `data` are historical."""
        commit = self._latest()
        return list(map(self._locate, commit.folders if commit else []))

    def expired_folders(self, keep_versions: int) -> list[str]:
        """Return folders not used by the last `keep_versions` versions, for retention cleanup.

        This includes uncommitted writes, so call it only while no job is writing to the table.
        """
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept")
        commits = map(self._load, self._commits.names("*.json")[-keep_versions:])
        referenced = {folder for commit in commits for folder in commit.folders}
        existing = (
            f"data/{name}" for name in Directory(self.spark, self.path).names("data/*")
        )
        return [self._locate(folder) for folder in existing if folder not in referenced]

    def save(
        self,
        df: DataFrame,
        *,
        file_format: str = PARQUET,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`, and return the data read back from storage."""
        if file_format not in (PARQUET, CSV) or (file_format == CSV and partition_by):
            raise ValueError(
                "A table is saved as Parquet, or as CSV without partitions"
            )
        previous = self._latest()
        folder = _new_data_path()
        if file_format == CSV:
            write_csv(df, self._locate(folder))
        else:
            df.write.parquet(self._locate(folder), partitionBy=list(partition_by))
        version = previous.version + 1 if previous else 1
        schema = df.schema.jsonValue()
        commit = Commit(
            version, schema, file_format, base=folder, notes=dict(notes or {})
        )
        self._publish(commit)
        if file_format == CSV:
            pointer = f"{self._locate(folder)}\n".encode()
            Directory(self.spark, self.path).write_bytes(
                CURRENT_POINTER_FILE, pointer, overwrite=True
            )
        return self._rows(commit)

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if self._latest() is None:
            self._publish(Commit(1, schema.jsonValue()))

    def append(self, df: DataFrame, *, notes: Mapping[str, Any] | None = None) -> None:
        """Append `df` to the table, creating the table if it does not exist."""
        self._publish_change(self._with_addition(df, notes))

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        *,
        touched: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace all rows of the affected keys with `df`. Keys are null-safe and may repeat.

        The affected keys come from `touched` if given, otherwise from `df`. A key in `touched`
        with no rows in `df` is deleted. The operation is idempotent.
        """
        commit = self._with_addition(df, notes)
        if commit.key and commit.key != list(key):
            raise ValueError(
                f"{self.path} is keyed by {commit.key}, not by {list(key)}"
            )
        if touched is None:
            key_folder = commit.additions[-1]
        else:
            key_folder = self._write_change(touched.select(*key), commit.version)
        replaced_keys = [*commit.replaced_keys, key_folder]
        self._publish_change(
            replace(commit, key=list(key), replaced_keys=replaced_keys)
        )

    def _publish_change(self, commit: Commit) -> None:
        self._publish(commit)
        schema, generation = StructType.fromJson(commit.schema), 0
        while (
            len(
                row_folders := _filter_by_generation(
                    commit, commit.additions, generation
                )
            )
            >= MAX_CHANGES
        ):
            key_folders = _filter_by_generation(
                commit, commit.replaced_keys, generation
            )
            to_compact = replace(
                commit, base=None, additions=row_folders, replaced_keys=key_folders
            )
            compacted = [self._write_stamped(self._stamped_rows(to_compact, schema))]
            if key_folders:
                compacted.append(
                    self._write_stamped(self._last_replaced(to_compact, schema))
                )
            generation += 1
            retained = {
                name: level
                for name, level in commit.generations.items()
                if level >= generation
            }
            commit = replace(
                commit,
                version=commit.version + 1,
                additions=[name for name in commit.additions if name in retained]
                + compacted[:1],
                replaced_keys=[
                    name for name in commit.replaced_keys if name in retained
                ]
                + compacted[1:],
                generations=retained | dict.fromkeys(compacted, generation),
            )
            self._publish(commit)

    def _with_addition(self, df: DataFrame, notes: Mapping[str, Any] | None) -> Commit:
        previous = self._latest() or Commit(0, df.schema.jsonValue())
        table_schema = StructType.fromJson(previous.schema)
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in table_schema
        }:
            raise ValueError(
                f"The new rows don't have the columns and types of {self.path}"
            )
        version = previous.version + 1
        return replace(
            previous,
            version=version,
            additions=[*previous.additions, self._write_change(df, version)],
            notes={**previous.notes, **(notes or {})},
        )

    def _write_change(self, df: DataFrame, version: int) -> str:
        version_col = F.lit(version).cast(_VERSION_FIELD.dataType)
        return self._write_stamped(df.withColumn(_VERSION_FIELD.name, version_col))

    def _write_stamped(self, df: DataFrame) -> str:
        folder = _new_data_path()
        writer = create_bucket_writer(df) if BUCKET_COLUMN in df.columns else df.write
        writer.parquet(self._locate(folder))
        return folder

    def _rows(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if commit.base and not commit.additions:
            return self._read_base(commit, schema)
        return self._stamped_rows(commit, schema).drop(_VERSION_FIELD.name)

    def _stamped_rows(self, commit: Commit, schema: StructType) -> DataFrame:
        """Return rows not superseded by a later upsert, each with the version that added it."""
        df = self._read_changes(commit.additions, schema.fields)
        if commit.base:
            base_df = self._read_base(commit, schema)
            df = df.unionByName(base_df.withColumn(_VERSION_FIELD.name, F.lit(0)))
        if not commit.replaced_keys:
            return df
        key_conditions = [
            f"row.{quoted(name)} <=> replaced.{quoted(name)}" for name in commit.key
        ]
        is_superseded = " AND ".join(
            [
                *key_conditions,
                f"row.{_VERSION_FIELD.name} < replaced.{_VERSION_FIELD.name}",
            ]
        )
        replaced_df = self._last_replaced(commit, schema).alias("replaced")
        return df.alias("row").join(replaced_df, F.expr(is_superseded), "anti")

    def _last_replaced(self, commit: Commit, schema: StructType) -> DataFrame:
        keys_df = self._read_changes(
            commit.replaced_keys, [schema[name] for name in commit.key]
        )
        return keys_df.groupBy(*commit.key).agg(
            F.max(_VERSION_FIELD.name).alias(_VERSION_FIELD.name)
        )

    def _read_base(self, commit: Commit, schema: StructType) -> DataFrame:
        if commit.file_format == CSV:
            return read_csv(self.spark, self._locate(commit.base), schema)
        df = self.spark.read.schema(schema).parquet(self._locate(commit.base))
        return df.selectExpr(*map(quoted, schema.names))

    def _read_changes(
        self, folders: Sequence[str], columns: Sequence[StructField]
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType([*columns, _VERSION_FIELD]))
        return reader.parquet(*map(self._locate, folders))

    def _locate(self, folder: str) -> str:
        return posixpath.join(self.path, folder)

    def _latest(self) -> Commit | None:
        name = self._commits.last_name("*.json")
        return self._load(name) if name else None

    def _load(self, name: str) -> Commit:
        return Commit(**json.loads(self._commits.read_text(name)))

    def _publish(self, commit: Commit) -> None:
        self._commits.publish_text(
            _commit_filename(commit.version), json.dumps(asdict(commit))
        )


def _filter_by_generation(
    commit: Commit, folders: Sequence[str], generation: int
) -> list[str]:
    return [
        folder for folder in folders if commit.generations.get(folder, 0) == generation
    ]


def _commit_filename(version: int) -> str:
    return f"{version:08d}.json"


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Store:
    """The output location of a study: a folder of versioned tables."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, which need not exist yet."""
        return VersionedTable(self.spark, self.path(name))

    def tables(self) -> list[VersionedTable]:
        """List all committed tables, including those nested one level deep in result folders."""
        root = Directory(self.spark, self.root)
        top_level = root.names("*")
        names = [
            *top_level,
            *(
                f"{parent}/{name}"
                for parent in top_level
                for name in root.names(f"{parent}/*")
            ),
        ]
        tables = (self.table(name) for name in names if root.contains(f"{name}/data"))
        return [table for table in tables if table.version()]

    def path(self, *names: str) -> str:
        """Return a path under the store root."""
        return posixpath.join(self.root, *names)
