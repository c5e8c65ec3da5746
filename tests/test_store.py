from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import assert_same_rows
from wardledger.errors import ConcurrentWriteError, TableNotSavedError
from wardledger.sources import store as store_module
from wardledger.sources.filesystem import Directory
from wardledger.sources.inline import create_inline_table
from wardledger.sources.scratch import CHECKPOINT_DIR_KEY, get_scratch_root
from wardledger.sources.store import CSV, PARQUET


@pytest.fixture
def rows(spark):
    return lambda *values: create_inline_table(spark, values, "key STRING, value INT")


@pytest.mark.parametrize("file_format", [PARQUET, CSV])
def test_save_overwrites_table_and_keeps_version_history(store, rows, file_format):
    table = store.table("t")
    first_version_df = table.save(rows(("01", 1)), file_format=file_format)
    table.save(rows(("02", 2), (None, None)), file_format=file_format)
    assert_same_rows(table.read(), [("02", 2), (None, None)])
    assert_same_rows(table.read(version=1), [("01", 1)])
    assert_same_rows(first_version_df, [("01", 1)])
    assert table.save(rows(), file_format=file_format).collect() == []


def test_failed_write_leaves_table_unchanged(store, rows):
    table = store.table("t")
    failing_df = store.spark.range(9).selectExpr(
        "'b' AS key", "if(id < 8, 1, raise_error('x')) AS value"
    )
    with pytest.raises(Exception, match="USER_RAISED"):
        table.save(failing_df)
    with pytest.raises(TableNotSavedError):
        table.read()
    table.save(rows(("a", 1)))
    with pytest.raises(Exception, match="USER_RAISED"):
        table.upsert(failing_df, ["key"])
    assert_same_rows(table.read(), [("a", 1)])


def test_upsert_replaces_all_rows_per_key_and_writes_only_changed_keys(store, rows):
    table = store.table("t")
    table.save(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    for _ in range(2):
        table.upsert(rows(("a", 5), (None, 6), (None, 6), ("c", 7)), ["key"])
    assert_same_rows(table.read(), [("a", 5), ("b", 3), (None, 6), (None, 6), ("c", 7)])
    latest_change_df = store.spark.read.parquet(table.data_folders()[-1])
    assert "b" not in {row.key for row in latest_change_df.collect()}


def test_touched_key_without_rows_is_deleted_and_can_be_reinserted(store, rows):
    table = store.table("t")
    table.upsert(rows(("a", 1), ("b", 2)), ["key"])
    table.upsert(rows(), ["key"], touched=rows(("a", None)))
    assert_same_rows(table.read(), [("b", 2)])
    table.append(rows(("a", 3), ("b", 4)))
    assert_same_rows(table.read(), [("a", 3), ("b", 2), ("b", 4)])


def test_compaction_merges_changes_without_rewriting_base(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGES", 2)
    table = store.table("t")
    table.save(rows(("a", -1), ("base", 0), ("deleted", 0)))
    [base_folder] = table.data_folders()
    table.upsert(rows(), ["key"], touched=rows(("deleted", None)))
    table.append(rows(("a", -2), ("appended", 0)))
    for step in range(5):
        table.upsert(rows(("a", step), (str(step), 0)), ["key"], notes={"step": step})
    # Seven changes compact into batches of four and two (each with a keys folder), plus the latest change.
    assert table.data_folders()[0] == base_folder and len(table.data_folders()) == 6
    assert table.note("step") == 4
    assert_same_rows(
        table.read(), [("a", 4), *((key, 0) for key in ["base", "appended", *"01234"])]
    )


def test_rejects_changes_with_mismatched_schema_or_keys(store, rows):
    table = store.table("t")
    table.upsert(rows(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="columns and types"):
        table.append(rows(("a", 1)).drop("value"))
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(rows(("a", 1)), ["value"])


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    directory = Directory(spark, str(tmp_path))
    directory.publish_text("commit", "first é")
    with pytest.raises(ConcurrentWriteError):
        directory.publish_text("commit", "second")
    assert directory.read_text("commit") == "first é"


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(make_stub_session("yarn", {}))


def test_scratch_root_defaults_to_temp_dir_in_local_mode():
    session = make_stub_session("local[2]", {})
    assert Path(get_scratch_root(session)).is_dir()
    assert get_scratch_root(session) == get_scratch_root(session)
