import datetime
import itertools
import random

import pytest

from tests.building import (
    make_cell,
    make_filings,
    make_input_df,
    header,
    make_delivery_line,
    write_tables,
    write_year_folders,
)
from tests.comparing import assert_same_rows
from wardledger.forms import FORM_2010
from wardledger.sources import deliveries
from wardledger.sources.inline import create_inline_table
from wardledger.sources.inputs import (
    compute_input_fingerprint,
    open_input,
    read_variable_map,
)
from wardledger.sources.stage_csv import read_csv, write_csv
from wardledger.sources.variable_map import (
    MAX_MAP_ENTRIES,
    STANDARD_MAP,
    MappedCell,
    VariableMap,
)
from wardledger.sources.year_folders import scan_year_folders

ALPHA_FILE = FORM_2010.file_path(2012, "ALPHA")

RAW_ROWS = [
    header(1, "010001", npi="0000000042"),
    header(1, "020002", form="v1996", folder=2009),
    make_cell(1, "beds", " 055 "),
    make_cell(1, "beds", "40", form="v1996", folder=2009),
    make_cell(1, "street", '1 "A" ST, STE 2\\'),
    make_cell(1, "zip", "01234"),
    make_cell(1, "city", "NA"),
    make_cell(1, "county", None),
]


class TestYearFolders:
    def test_scan_matches_table_schema_and_rows(self, spark, tmp_path):
        rows = [*RAW_ROWS, header(9, folder=2018), header(9, form="v1996", folder=1997)]
        root = write_year_folders(tmp_path / "with space + 100%", rows)
        actual = scan_year_folders(spark, root)
        expected = make_filings(spark, rows)
        for table in ("headers", "numeric_cells", "alpha_cells"):
            assert getattr(actual, table).dtypes == getattr(expected, table).dtypes
            assert_same_rows(getattr(actual, table), getattr(expected, table))

    def test_missing_file_type_yields_empty_dataframe(self, spark, tmp_path):
        filings = scan_year_folders(spark, write_year_folders(tmp_path, [header(1)]))
        assert filings.alpha_cells.collect() == []

    def test_preserves_multiline_values(self, spark, tmp_path):
        texts = ["1 MAIN\nREAR", "2 MAIN\r\nREAR", "3 MAIN\rREAR"]
        for index, first_text in enumerate(texts):
            rows = [make_cell(1, "street", text) for text in [first_text, *texts]]
            filings = scan_year_folders(
                spark, write_year_folders(tmp_path / str(index), rows)
            )
            assert [row.itm_val_num for row in filings.alpha_cells.collect()] == [
                first_text,
                *texts,
            ]

    def test_handles_crlf_line_endings(self, spark, tmp_path):
        root = write_year_folders(tmp_path, [make_cell(1, "zip", "01234")])
        (tmp_path / ALPHA_FILE).write_bytes(
            b'1,S,1,1,A\r\n2,S,1,1,"B,\nC"\r\n3,S,1,1,\r\n'
        )
        cells_df = scan_year_folders(spark, root).alpha_cells
        assert [row.itm_val_num for row in cells_df.collect()] == ["A", "B,\nC", None]

    def test_drops_malformed_lines_regardless_of_column_pruning(self, spark, tmp_path):
        root = write_year_folders(tmp_path, [make_cell(1, "zip", "01234")])
        # Synthetic malformed lines, followed by one valid line.
        (tmp_path / ALPHA_FILE).write_text(
            "one,S,1,1,A\n2,S,1,1,B,C\n3,S,1\n4,S,1,1,D\n"
        )
        cells_df = scan_year_folders(spark, root).alpha_cells
        assert cells_df.count() == 1
        assert_same_rows(cells_df.select("itm_val_num"), [("D",)])

    def test_open_input_detects_both_layouts(self, spark, tmp_path):
        tables_path = write_tables(tmp_path / "tables", RAW_ROWS)
        folders_path = write_year_folders(tmp_path / "folders", RAW_ROWS)
        for path in (tables_path, folders_path):
            filings, variable_map = open_input(spark, path)
            assert filings.headers.count() == 2
            assert set(variable_map.entries) == set(STANDARD_MAP.entries)
        with pytest.raises(FileNotFoundError):
            open_input(spark, str(tmp_path))

    def test_fingerprint_changes_only_when_files_change(self, spark, tmp_path):
        root = write_year_folders(tmp_path / "with space", RAW_ROWS)
        initial_fingerprint = compute_input_fingerprint(spark, root)
        assert compute_input_fingerprint(spark, root) == initial_fingerprint
        write_year_folders(tmp_path / "with space", [header(2)])
        assert compute_input_fingerprint(spark, root) != initial_fingerprint


def split_by_hand(text: str) -> list[str] | None:
    """Split a CSV line with a reference state machine; return None if its quoting is invalid."""
    fields, state = [""], "start"
    for char in text:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


class TestDeliveredLines:
    def test_parsing_matches_reference_parser_on_all_short_lines(self, spark):
        suffixes = [
            "".join(chars)
            for n in range(7)
            for chars in itertools.product('a,"\\', repeat=n)
        ]
        texts = [f"1,S200001,00100,{suffix}" for suffix in suffixes]
        rows = [
            make_delivery_line(n, "2020-01-17", ALPHA_FILE, text)
            for n, text in enumerate(texts)
        ]
        expected_accepted, expected_rejected = [], []
        for n, fields in enumerate(map(split_by_hand, texts)):
            if fields is None:
                expected_rejected.append((n, "quoting"))
            elif len(fields) != 5 or not fields[3]:
                expected_rejected.append(
                    (n, "key" if len(fields) == 5 else "field_count")
                )
            else:
                expected_accepted.append((n, fields[3], fields[4] or None))
        lines_df = make_input_df(spark, "delivery_lines", rows)
        cells_df = deliveries.scan_alpha_cells(lines_df)
        assert_same_rows(
            cells_df.select("line_id", "clmn_num", "itm_val_num"), expected_accepted
        )
        assert_same_rows(
            deliveries.rejected_lines(lines_df).select("line_id", "reason"),
            expected_rejected,
        )

    def test_reports_first_matching_rejection_reason(self, spark):
        # Synthetic invalid paths and malformed lines.
        cases = [
            (ALPHA_FILE + ".bak", None, "path"),
            (ALPHA_FILE.lower(), "1,a,b,c,d", "path"),
            ("v2010/HospitalFY2012/hosp10_2013_ALPHA.CSV", "1,a,b,c,d", "path"),
            (FORM_2010.file_path(2018, "ALPHA"), "1,a,b,c,d", "path"),
            (ALPHA_FILE, None, "blank"),
            (ALPHA_FILE, "", "blank"),
            (ALPHA_FILE, '1,a,b,c,"d"\n', "quoting"),
            (ALPHA_FILE, " ", "field_count"),
            (FORM_2010.file_path(2012, "RPT"), "1,a,b,c,d", "field_count"),
            (FORM_2010.file_path(2012, "RPT"), "," * 17, "key"),
            (ALPHA_FILE, "RPT_REC_NUM,a,b,c,d", "key"),
            (ALPHA_FILE, "1" * 19 + ",a,b,c,d", "key"),
            (ALPHA_FILE, " 1,a,b,c,d", "key"),
        ]
        rows = [
            make_delivery_line(n, "2020-01-17", path, text)
            for n, (path, text, _) in enumerate(cases)
        ]
        rejected_df = deliveries.rejected_lines(
            make_input_df(spark, "delivery_lines", rows)
        )
        assert_same_rows(rejected_df.select("file_path", "line_text", "reason"), cases)

    def test_very_long_field_is_not_truncated(self, spark):
        long_value = 'é, "quoted"\n' * 50_000
        text = '"007",S,1,1,"' + long_value.replace('"', '""') + '"'
        many_fields = "," * 200_000
        rows = [
            make_delivery_line(n, "2020-01-17", ALPHA_FILE, t)
            for n, t in enumerate([text, many_fields])
        ]
        lines_df = make_input_df(spark, "delivery_lines", rows)
        cells_df = deliveries.scan_alpha_cells(lines_df).select(
            "rpt_rec_num", "itm_val_num"
        )
        assert_same_rows(cells_df, [(7, long_value)])
        assert_same_rows(
            deliveries.rejected_lines(lines_df).select("reason"), [("field_count",)]
        )

    def test_reads_delivery_from_year_folders(self, spark, tmp_path):
        delivery_date = datetime.date(2020, 4, 16)
        lines_df = deliveries.read_delivery(
            spark, write_year_folders(tmp_path, RAW_ROWS), delivery_date
        )
        expected = [
            (delivery_date, "v2010", 2012, 1, 1, 4, True),
            (delivery_date, "v1996", 2009, 1, 1, 0, False),
        ]
        assert_same_rows(deliveries.build_folder_manifest(lines_df), expected)
        assert deliveries.rejected_lines(lines_df).collect() == []


class TestStageCsv:
    def test_round_trip_preserves_values(self, spark, tmp_path):
        alphabet = ' ,"\\\n\r\t#a0é\ufeff'
        texts = [
            "".join(c)
            for n in range(1, 4)
            for c in itertools.product(alphabet, repeat=n)
        ]
        texts += [None, "NA", "null", "NaN", "007", "😀", "a\x00b", "x" * 100_000]
        rng = random.Random(1)
        numbers = [None, 0.1, 1e300, -5e-324, *(rng.uniform(-1e9, 1e9) for _ in texts)]
        dates = itertools.cycle(
            [None, datetime.date(2012, 2, 29), datetime.date(1, 1, 1)]
        )
        rows = [
            *zip(texts, numbers, dates, texts, strict=False),
            (None, None, None, None),
        ]
        df = create_inline_table(
            spark, rows, "first STRING, number DOUBLE, day DATE, last STRING"
        )
        write_csv(df, str(tmp_path / "stage"))
        assert_same_rows(
            read_csv(spark, str(tmp_path / "stage"), df.schema), rows, tolerance=0
        )

    @pytest.mark.parametrize("names", ["b,a", "a,c", "a", "a,b,c"])
    def test_rejects_header_that_does_not_match_schema(self, spark, tmp_path, names):
        (tmp_path / "stage.csv").write_text(f"{names}\n1,2\n")
        schema = create_inline_table(spark, [], "a INT, b INT").schema
        with pytest.raises(Exception, match="(?i)header"):
            read_csv(spark, str(tmp_path), schema).collect()

    def test_infers_schema_and_keeps_zero_padded_codes_as_strings(
        self, spark, tmp_path
    ):
        (tmp_path / "stage.csv").write_text(
            "id,zip,amount,day,flag,no.value,mixed\n"
            "1,12345,5,1/5/2012,true,,7\n"
            "-20,01234,1.5E3,2012-06-30,FALSE,,N/A\n"
            ",,,,,,\n"
        )
        df = read_csv(spark, str(tmp_path))
        expected_types = [
            "bigint",
            "string",
            "double",
            "date",
            "boolean",
            "string",
            "string",
        ]
        assert [data_type for _, data_type in df.dtypes] == expected_types
        expected = [
            (1, "12345", 5.0, datetime.date(2012, 1, 5), True, None, "7"),
            (-20, "01234", 1500.0, datetime.date(2012, 6, 30), False, None, "N/A"),
            (None,) * 7,
        ]
        assert_same_rows(df, expected)


class TestVariableMap:
    BEDS = MappedCell("v2010", "beds", "numeric", "S300001", "01400", "00200")

    def test_standard_map_matches_input_table(self, spark, tiny_tables):
        assert set(read_variable_map(spark, tiny_tables).entries) == set(
            STANDARD_MAP.entries
        )

    @pytest.mark.parametrize(
        "change",
        [
            {"line_num": "01500"},
            {"form_version": "v1996", "cell_source": "alpha"},
            {"variable_name": "other", "cell_source": "text"},
            {"variable_name": "other", "clmn_num": None},
        ],
    )
    def test_rejects_conflicting_or_incomplete_entries(self, change):
        with pytest.raises(ValueError):
            VariableMap([self.BEDS, self.BEDS._replace(**change)])

    def test_rejects_table_too_large_to_broadcast(self, spark):
        columns = [f"string(id) AS {field}" for field in MappedCell._fields]
        with pytest.raises(ValueError, match="at most"):
            VariableMap.from_frame(
                entries_df := spark.range(MAX_MAP_ENTRIES + 1).selectExpr(*columns)
            )
        entries_df = entries_df.drop("cell_source").selectExpr(
            "*", "'alpha' AS cell_source"
        )
        large_map = VariableMap.from_frame(entries_df, max_entries=MAX_MAP_ENTRIES + 1)
        assert large_map.only(large_map.names()).entries == large_map.entries
