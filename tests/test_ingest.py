"""Tests for CSV and workbook ingestion. All malformed files written here are synthetic."""

from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, count_distinct, spark_partition_id, transform

from panelytics.jobs import csv_ingest, workbook_ingest
from panelytics.sources import csv_text, deliveries, layouts
from panelytics.sources.csv_export import CSV_WRITE_OPTIONS, read_csv
from panelytics.sources.store import read_table
from panelytics.sources.tables import MissingColumnsError
from tests.brute_force import (
    parse_csv_records,
    parse_csv_rows,
    month,
    parse_float,
    parse_int,
    parse_workbook_cells,
)
from tests.comparing import assert_rows_equal
from tests.samples import write_files, read_rows, read_sample_files, build_workbook
from tests.sessions import spark_setting, stage_widths

TWO_COLUMN_LAYOUT = layouts.FileLayout(layouts.identity_aliases("a", "b"))
REQUIRED_HEADERS = {
    "resales": "month,resale_price",
    "agent_records": "property_type,transaction_type,transaction_date,salesperson_reg_num",
    "auctions": "month,bidding_no,vehicle_class,quota,bids_success,bids_received,premium",
    "indicators": "DataSeries",
    "housing": (
        "Subzone|subzone,Estimated completion year|completion_year,Total number of units|units"
    ),
}
EDGE_CASE_FILES = {
    "agent_records": {
        "odd/few columns.csv": REQUIRED_HEADERS["agent_records"]
        + "\nhdb ,NA, jan-2020 \n,,JAN-20,1\n",
    },
    "auctions": {
        "odd/empty 100%+é.csv": "",
        "odd/header only.csv": REQUIRED_HEADERS["auctions"],
        "odd/no market.csv": (
            REQUIRED_HEADERS["auctions"]
            + ',month\r\n\r\n2020-3,2.0,A,"1,234",NA\r\n \r\n'
        ),
    },
    "housing": {
        "odd/both.csv": "\N{BYTE ORDER MARK}\nsubzone,Subzone,completion_year,units,Remarks\n"
        'short, Long ,2024.0,"1,200","a ""b""\r\n\r\nc,"\n"NA","",TBC\na,b,1,2,3,\n""\n',
    },
    "indicators": {
        "odd/years.csv": "2020, 2021.0,2020,20.5,DataSeries\n1,2,3,4, Rate\n5\n",
        "odd/no years.csv": "DataSeries\nRate",
    },
}


def find_missing_columns(dataset: str, content: str) -> str:
    header = parse_csv_rows(content)[0]
    required = [aliases.split("|") for aliases in REQUIRED_HEADERS[dataset].split(",")]
    return ",".join(
        aliases[0] for aliases in required if not set(aliases) & set(header)
    )


def get_field_by_aliases(record: dict, *aliases: str) -> str | None:
    return next(record[alias] for alias in aliases if alias in record)


def typed_agent_record(record: dict) -> list[tuple]:
    try:
        txn_date = datetime.strptime(
            (record["transaction_date"] or "").strip(), "%b-%Y"
        ).date()
    except ValueError:
        return []
    agent = record["salesperson_reg_num"], record.get("salesperson_name")
    types = [
        record[n] and record[n].upper() for n in ("property_type", "transaction_type")
    ]
    town = (record.get("town") or "").strip().upper() or None
    return [
        (
            txn_date,
            *agent,
            *types,
            record.get("represented"),
            town,
            record.get("general_location"),
        )
    ]


def typed_auction(record: dict) -> list[tuple]:
    round_key = month(record["month"]), parse_int(record["bidding_no"])
    measures = [
        parse_float(record[name])
        for name in REQUIRED_HEADERS["auctions"].split(",")[3:]
    ]
    typed_row = record.get("market"), *round_key, record["vehicle_class"], *measures
    return [] if None in round_key else [typed_row]


def typed_project(record: dict) -> list[tuple]:
    subzone, year, units = (
        get_field_by_aliases(record, *n.split("|"))
        for n in REQUIRED_HEADERS["housing"].split(",")
    )
    parsed_fields = subzone and subzone.strip(), parse_int(year), parse_float(units)
    return [(record.get("Project"), *parsed_fields, record.get("Remarks"))]


def typed_indicator(record: dict) -> list[tuple]:
    labels = record["DataSeries"], record.get("Planning Area")
    year_columns = [name for name in record if parse_int(name) is not None]
    return [
        (*labels, parse_int(name), parse_float(record[name])) for name in year_columns
    ]


def test_file_check_reports_missing_columns_and_record_counts(
    spark, sample_dir, tmp_path
):
    expected = []
    for file in read_rows(sample_dir, "csv_files"):
        header, records = parse_csv_rows(file["content"])
        missing = find_missing_columns(file["dataset"], file["content"])
        length_diffs = [len(record) - len(header) for record in records]
        counts = (
            len(records),
            sum(n > 0 for n in length_diffs),
            sum(n < 0 for n in length_diffs),
        )
        expected.append((file["path"], file["dataset"], not missing, missing, *counts))
    assert_rows_equal(
        csv_ingest.check_csv_files(spark, sample_dir, str(tmp_path)), expected
    )
    rejected = [(row[0], row[1], row[3]) for row in expected if row[3]]
    assert_rows_equal(read_table(spark, str(tmp_path), "rejected_files"), rejected)


def test_file_check_accepts_unknown_dataset_and_long_fields(spark):
    long_field = '"' + 'word, ""quoted""\n' * 50_000 + '"'
    rows = [("a", "other", ""), ("b", "other", f"x,y\n{long_field},1\n" + "," * 50_000)]
    files_df = spark.createDataFrame(
        rows, "path string, dataset string, content string"
    )
    expected = [("a", "other", True, "", 0, 0, 0), ("b", "other", True, "", 2, 1, 0)]
    assert_rows_equal(
        deliveries.check_files(files_df, layouts.LAYOUTS_BY_DATASET), expected
    )


CSV_FIELD_STRATEGY = st.one_of(
    st.text("ab é", max_size=3),
    st.text('a,"\r\n', max_size=4).map(
        lambda text: '"' + text.replace('"', '""') + '"'
    ),
)
CSV_LINE_STRATEGY = st.tuples(
    st.lists(CSV_FIELD_STRATEGY, max_size=4).map(",".join),
    st.sampled_from(["\n", "\r\n"]),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(CSV_LINE_STRATEGY.map("".join), max_size=5).map("".join),
        min_size=20,
        max_size=40,
    )
)
def test_csv_parsing_matches_python_csv_module(spark, texts):
    parse_expr = transform(csv_text.split_records("text"), csv_text.header_names)
    actual = (
        spark.createDataFrame(list(zip(texts)), "text string")
        .select(parse_expr)
        .collect()
    )
    for text, (rows,) in zip(texts, actual):
        header, records = parse_csv_rows(text)
        assert rows == ([header, *records] if header else [])


@pytest.mark.parametrize(
    ("dataset", "ingest", "typed"),
    [
        ("agent_records", csv_ingest.ingest_agents, typed_agent_record),
        ("auctions", csv_ingest.ingest_auctions, typed_auction),
        ("housing", csv_ingest.ingest_housing, typed_project),
        ("indicators", csv_ingest.ingest_indicators, typed_indicator),
    ],
)
def test_ingest_loads_quarantines_or_rejects_all_input(
    spark, sample_dir, tmp_path, monkeypatch, dataset, ingest, typed
):
    files = read_sample_files(sample_dir, dataset) | EDGE_CASE_FILES[dataset]
    input_dir = write_files(files, tmp_path / "in box")
    output_dir = str(tmp_path / "output")
    rejected = {
        path: missing
        for path, text in files.items()
        if (missing := find_missing_columns(dataset, text))
    }
    accepted = {path: text for path, text in files.items() if path not in rejected}
    parsed_records = [
        (path, record)
        for path, text in accepted.items()
        for record in parse_csv_records(text)
    ]
    expected = [
        (path, *row) for path, record in parsed_records for row in typed(record)
    ]

    assert_rows_equal(ingest(spark, input_dir, output_dir), expected)
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 1000)
    assert_rows_equal(ingest(spark, input_dir, output_dir), expected)
    assert_rows_equal(
        read_table(spark, output_dir, "rejected_files").drop("reason"), rejected.items()
    )
    total_count = sum(len(parse_csv_rows(text)[1]) for text in accepted.values())
    valid_count = len(
        expected if dataset in ("agent_records", "auctions") else parsed_records
    )
    assert (
        read_table(spark, output_dir, "quarantine").count() == total_count - valid_count
    )


def test_read_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    files = {
        "one.csv": '\N{BYTE ORDER MARK}a,b\r\n1,"x\r\ny"\r\n\r\nNA,""\r\n',
        "more/two.csv": '\nextra,"b",a,a\n0," p, ""q"" ",2,9\n0,short\n0,"v\r\nw",3\n',
    }
    input_dir = write_files(files, tmp_path)
    layout = TWO_COLUMN_LAYOUT
    common_rows = [("1", "x\r\ny"), ("2", ' p, "q" '), (None, "short"), ("3", "v\r\nw")]
    assert_rows_equal(read_csv(spark, input_dir, layout), [*common_rows, (None, None)])
    assert_rows_equal(
        read_csv(spark, input_dir, layout, missing_tokens=()),
        [*common_rows, ("NA", "")],
    )


@pytest.mark.parametrize(
    "start", ["", "\N{BYTE ORDER MARK}", "\r\n", "\N{BYTE ORDER MARK}\r\n"]
)
@pytest.mark.parametrize("note", ["a, b", "a\nb"])
def test_read_csv_splits_large_file_unless_multiline(spark, tmp_path, start, note):
    rows = [(str(i), note if i == 4000 else None) for i in range(5000)]
    text = start + '"a",b\r\n' + "".join(f'{a},"{b or ""}"\r\n' for a, b in rows)
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        result_df = read_csv(
            spark, write_files({"a.csv": text}, tmp_path), TWO_COLUMN_LAYOUT
        )
        assert_rows_equal(result_df, rows)
        num_partitions = result_df.select(spark_partition_id()).distinct().count()
    assert (num_partitions == 1) == ("\n" in note)


@pytest.mark.parametrize("alphabet", ['a ,"\\#\t', 'a ,"\r', 'a ,"\r\n'])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, alphabet):
    texts = [
        None,
        *("".join(t) for size in range(5) for t in product(alphabet, repeat=size)),
    ]
    rows = [(text, skipped, text) for text, skipped in zip(texts, reversed(texts))]
    source_df = spark.createDataFrame(rows, "a string, skipped string, b string")
    source_df.write.options(**CSV_WRITE_OPTIONS).csv(str(tmp_path / "export"))
    result_df = read_csv(spark, str(tmp_path / "export"), TWO_COLUMN_LAYOUT, ())
    assert_rows_equal(result_df, zip(texts, texts))


@pytest.mark.parametrize("split_bytes", ["16", "1m"])
def test_mixed_line_endings_parse_with_or_without_multiline_files(
    spark, tmp_path, split_bytes
):
    mixed_csv = 'a,b\n1,x\r\n\r\n \n2,"y"\r\n3,\r\n4\r\n \r\n5,z\n'
    records = [("1", "x"), ("2", "y"), ("3", None), ("4", None), ("5", "z")]
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        assert_rows_equal(
            read_csv(
                spark,
                write_files({"a.csv": mixed_csv}, tmp_path),
                TWO_COLUMN_LAYOUT,
                (),
            ),
            records,
        )
        input_dir = write_files({"b.csv": mixed_csv + '6,"two\r\nlines"\r\n'}, tmp_path)
        assert_rows_equal(
            read_csv(spark, input_dir, TWO_COLUMN_LAYOUT, ()),
            [*records * 2, ("6", "two\r\nlines")],
        )


def test_multiline_file_does_not_prevent_splitting_other_files(spark, tmp_path):
    files = {
        "a.csv": "a,b\n" + "clean,1\n" * 9000,
        "b c%.csv": "a,b\n" + 'spans,"1\n2"\n' * 9000,
    }
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        result_df = read_csv(spark, write_files(files, tmp_path), TWO_COLUMN_LAYOUT)
        grouped = result_df.withColumn("task", spark_partition_id()).groupBy("a")
        counts = grouped.agg(count("*"), count_distinct("task")).collect()
    assert_rows_equal(counts, [("clean", 9000, 8), ("spans", 9000, 1)])


@pytest.mark.parametrize("content", ["", "\r\n"])
def test_read_csv_raises_if_any_file_is_empty(spark, tmp_path, content):
    input_dir = write_files(
        {"good.csv": "a,b\n1,2\n", "more/bad.csv": content, "_SUCCESS": ""}, tmp_path
    )
    with pytest.raises(
        MissingColumnsError, match="bad.csv lacks the required columns: a, b"
    ):
        read_csv(spark, input_dir, TWO_COLUMN_LAYOUT)


def test_read_csv_supports_hadoop_filesystem_uris(spark, tmp_path):
    input_dir = write_files({"one.csv": "a,b\n1,2\n", "_SUCCESS": ""}, tmp_path)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./in", f"file:{input_dir}"
    )
    assert_rows_equal(
        read_csv(spark, "viewfs://exports/in", TWO_COLUMN_LAYOUT), [("1", "2")]
    )


def test_ingest_rejects_hidden_data_files_and_ignores_metadata_files(spark, tmp_path):
    hidden_paths = ["_feb.csv", ".mar.csv", "deep/_er/apr.csv"]
    paths = ["jan.csv", "_SUCCESS", "deep/.may.csv.crc", *hidden_paths]
    input_dir = write_files(
        dict.fromkeys(paths, "subzone,completion_year,units\nA,1,2"), tmp_path / "in"
    )
    assert csv_ingest.ingest_housing(spark, input_dir, str(tmp_path)).count() == 1
    rejected_df = read_table(spark, str(tmp_path), "rejected_files").select(
        "path", "reason"
    )
    assert_rows_equal(rejected_df, [(path, "hidden name") for path in hidden_paths])


def test_missing_columns_error_includes_file_name(spark, tmp_path):
    input_dir = write_files(
        {"good.csv": "a,b\n1,2\n", "bad.csv": "x,y\na,b\n"}, tmp_path
    )
    with pytest.raises(
        MissingColumnsError, match="bad.csv lacks the required columns: a, b"
    ):
        read_csv(spark, input_dir, TWO_COLUMN_LAYOUT)


def test_workbook_ingest_matches_reference_parser(spark, sample_dir, tmp_path):
    files = read_sample_files(sample_dir, "workbooks")
    cells = {path: parse_workbook_cells(content) for path, content in files.items()}
    output_dir = str(tmp_path / "output")
    result_df = workbook_ingest.run(
        spark, write_files(files, tmp_path / "in"), output_dir
    )
    assert_rows_equal(
        result_df, [(path, *cell) for path in files for cell in cells[path]]
    )
    rejected_df = read_table(spark, output_dir, "rejected_workbooks").select("path")
    assert_rows_equal(rejected_df, [(path,) for path in files if not cells[path]])


def test_workbooks_are_decoded_once_and_scanned_once_per_table(
    spark, tmp_path, monkeypatch
):
    sheet = [
        [],
        [],
        [*workbook_ingest.LABEL_HEADERS, 2000],
        *[[None, "A", 1, "Total", 5]] * 2,
    ]
    valid = build_workbook(
        dict.fromkeys(["2000", "2001-2010", "2011-2019", "2020"], sheet)
    )
    files = {
        "a.xlsx": valid,
        "b.xlsx": valid,
        "_c.xlsx": valid,
        "cut.xlsx": valid[:99],
        "0.xlsx": b"",
    }
    decode_count = spark.sparkContext.accumulator(0)
    decode = workbook_ingest.sheet_rows

    def count_workbooks(batches):
        for batch in batches:
            decode_count.add(len(batch))
            yield batch

    monkeypatch.setattr(
        workbook_ingest,
        "sheet_rows",
        lambda df: decode(df.mapInArrow(count_workbooks, df.schema)),
    )
    with stage_widths(spark) as task_counts:
        result_df = workbook_ingest.run(
            spark, write_files(files, tmp_path / "in"), str(tmp_path)
        )
    assert decode_count.value == len(files)
    assert task_counts.count(max(task_counts)) <= 3
    assert_rows_equal(
        result_df.select("planning_area", "subzone", "pop"), [(None, "A", 5.0)] * 16
    )
    rejected_df = read_table(spark, str(tmp_path), "rejected_workbooks").select("path")
    assert_rows_equal(rejected_df, [("_c.xlsx",), ("cut.xlsx",), ("0.xlsx",)])


def test_empty_workbook_directory_produces_empty_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert workbook_ingest.run(spark, str(tmp_path / "in"), str(tmp_path)).isEmpty()
    assert read_table(spark, str(tmp_path), "rejected_workbooks").isEmpty()


def test_workbook_ingest_parses_edge_cases_and_rejects_malformed_files(spark, tmp_path):
    labels = ["Planning Area", "Subzone", "Age", "Sex"]
    header_only_sheets = dict.fromkeys(
        ["2000", "2001-2010", "2011-2019", "2020"], [[], [], labels]
    )
    cells_without_refs = "".join(f'<c t="str"><v>{label}</v></c>' for label in labels)
    rich_text = '<c t="inlineStr"><is><r><t>No</t></r><r><t>rth</t></r><rPh><t>x</t></rPh></is></c>'
    edge_case_sheets = header_only_sheets | {
        "2000": [
            ["Title", 1999],
            [],
            [
                2000.0,
                "Sex",
                "2021",
                "Age",
                "Subzone",
                2000,
                20.5,
                "Planning Area",
                "Sex",
            ],
            [" 30 ", " Total ", 1, 4.0, " A ", 2, 3, 17, "ignored"],
            [],
            [None, None, "a footnote"],
            ["-", None, None, " 2.50 "],
        ],
        "2020": (
            f"<row/><row/><row>{cells_without_refs}<c><v>2020</v></c></row>"
            f"<row>{rich_text}<c/><c/><c/><c><v>1E2</v></c></row>"
        ),
    }
    files = {
        "odd.xlsx": build_workbook(edge_case_sheets),
        "cut.xlsx": build_workbook(edge_case_sheets)[:500],
        "empty.xlsx": b"",
        "garbled.xlsx": build_workbook(edge_case_sheets | {"2020": "<row><c>"}),
        "no sheet.xlsx": build_workbook({"2000": edge_case_sheets["2000"]}),
        "no age.xlsx": build_workbook(
            edge_case_sheets | {"2020": [[], [], ["Planning Area", "Subzone", "Sex"]]}
        ),
    }
    output_dir = str(tmp_path / "output")
    expected = [
        ("odd.xlsx", "2000", 4, 2000, "17", "A", "4", "Total", 30.0),
        ("odd.xlsx", "2000", 6, 2000, None, None, None, None, None),
        ("odd.xlsx", "2000", 7, 2000, None, None, " 2.50 ", None, None),
        ("odd.xlsx", "2020", 4, 2020, "North", None, None, None, 100.0),
    ]
    assert_rows_equal(
        workbook_ingest.run(spark, write_files(files, tmp_path / "in"), output_dir),
        expected,
    )
    reasons = dict(read_table(spark, output_dir, "rejected_workbooks").collect())
    assert reasons.pop("no sheet.xlsx") == "missing sheets: 2001-2010, 2011-2019, 2020"
    assert reasons.pop("no age.xlsx") == "sheet 2020 lacks headers: Age"
    assert sorted(reasons) == ["cut.xlsx", "empty.xlsx", "garbled.xlsx"]
    assert all(reason.startswith("unreadable workbook") for reason in reasons.values())
