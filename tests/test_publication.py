import csv
from pathlib import Path

import pytest

from tests.building import make_cell, to_csv_line, header
from tests.comparing import assert_same_rows
from wardledger import cli
from wardledger.sources.published import publish_csv


def read_as_external_consumer(folder: Path) -> list[dict]:
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_publish_writes_sorted_csv_panel_from_custom_folder_layout(store, tmp_path):
    street = ' 12 "Main" St,\nSuite 4\\'
    # Synthetic malformed record with an extra field.
    malformed_line = to_csv_line(make_cell(1, "beds", "1")) + ",250"
    files = {
        "heads": [to_csv_line(header(1, "b")), to_csv_line(header(2, "007"))],
        "numbers-2018": [malformed_line, to_csv_line(make_cell(1, "beds", "40"))],
        "texts": [
            to_csv_line(make_cell(1, "street", street)),
            to_csv_line(make_cell(2, "street", "NA")),
        ],
    }
    folder = tmp_path / "in" / "raw_v2010" / "fy2018"
    folder.mkdir(parents=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    layout_args = "--root-prefix raw_ --folder-prefix fy --file-names heads numbers-{year} texts".split()
    path_args = [
        "--input",
        f"{tmp_path}/in",
        "--output",
        store.root,
        "--to",
        f"{tmp_path}/panel",
    ]
    cli.main(
        ["publish", "--lenient", "--years", "v2010=2018-2019", *layout_args, *path_args]
    )

    rows = read_as_external_consumer(tmp_path / "panel")
    published = [(row["provider_number"], row["beds"], row["street"]) for row in rows]
    assert published == [("007", "", "NA"), ("b", "40.0", street)]
    bad_lines_df = (
        store.table("bad_lines_v2010").read().select("file_path", "line_text")
    )
    assert_same_rows(bad_lines_df, [("raw_v2010/fy2018/numbers-2018", malformed_line)])
    assert_same_rows(
        store.table("folder_gaps_v2010").read(), [("v2010", 2019, 0, 0, 0)]
    )


def test_republish_replaces_output_and_archives_previous_version(spark, tmp_path):
    path = tmp_path / "table"
    publish_csv(spark.range(9, numPartitions=3), str(path))
    assert_same_rows(publish_csv(spark.range(1), f"{path}/"), [(0,)])
    assert read_as_external_consumer(path) == [{"id": "0"}]
    [archived_dir] = (tmp_path / "table.editions").iterdir()
    assert len(read_as_external_consumer(archived_dir)) == 9


def test_publish_rejects_path_with_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("mine")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            publish_csv(spark.range(1), str(path))
    assert unrelated_file.read_text() == "mine"
