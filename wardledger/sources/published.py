"""Publish a table as CSV files at a fixed path, for tools that cannot read the table store."""

import datetime
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardledger.sources.filesystem import Directory
from wardledger.sources.stage_csv import read_csv, write_csv

# Marker file holding the published edition's ID. CSV readers skip files with a leading underscore.
_PUBLICATION_MARKER = "_EDITION"


def check_destination(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything other than a previous publication."""
    parent, name = posixpath.split(path.rstrip("/"))
    directory = Directory(spark, path)
    has_content = Directory(spark, parent or ".").contains_file(
        name
    ) or directory.names("*")
    if has_content and not directory.contains(_PUBLICATION_MARKER):
        raise FileExistsError(f"{path} holds files that are no published table")


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Replace the contents of `path` with `df` as CSV, and return the data read back from it.

    Each file has a header line, and file names follow the row order. Files are staged under
    `<path>.editions` and then swapped with the previous edition, which is archived there. `path`
    therefore never mixes two editions, but a crash between the moves leaves it empty until a rerun.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    check_destination(spark, path)
    editions_path = f"{path}.editions"
    target_dir = Directory(spark, path)
    edition_id = (
        f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    staging_dir = Directory(spark, posixpath.join(editions_path, edition_id))
    write_csv(df, staging_dir.path)
    staging_dir.write_bytes(_PUBLICATION_MARKER, edition_id.encode())
    if target_dir.exists():
        previous_id = (
            target_dir.read_text(_PUBLICATION_MARKER)
            if target_dir.contains(_PUBLICATION_MARKER)
            else f"before-{edition_id}"
        )
        target_dir.move_to(posixpath.join(editions_path, previous_id))
    staging_dir.move_to(path)
    return read_csv(spark, path, df.schema)
