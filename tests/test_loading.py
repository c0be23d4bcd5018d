"""Compare Spark's parsing of the CSV export with Python's csv module. The edge-case files are synthetic."""

import csv
import io
import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, regexp_extract, to_json

from adstrata.plans import load
from adstrata.queries import loading
from adstrata.runtime import create_local_df
from adstrata.schema import REPORT_SOURCES
from adstrata.sources.csv_export import NULL_TOKENS, Export, infer_source_name
from adstrata.sources.store import TableStore

EDGE_CASE_FIELDS = [
    "plain",
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "line\nbreak",
]
EDGE_CASE_FIELDS += ["crlf\r\nbreak", "\n\n", "back\\", '\\"']
EDGE_CASE_FIELDS += [
    "N/A",
    " N/A",
    "null",
    "#comment",
    "東京",
    'x",\n"y',
    "\t",
    "'",
    "x\uffffy",
    '\uffff,"',
]


def read_with_python(csv_text: str):
    """Return the normalized header and the records of a CSV file."""
    reader = csv.reader(io.StringIO(csv_text.removeprefix("\ufeff"), newline=""))
    header, *records = [record for record in reader if record] or [[]]
    return [
        name.lower().replace(" ", "_").replace("(", "").replace(")", "")
        for name in header
    ], records


def parse_with_python(csv_text: str, source: str):
    """Return the accepted records as tuples of the source's schema columns, and the rejected record count."""
    column_names, records = read_with_python(csv_text)
    valid_records = [
        {
            name: field
            for name, field in zip(column_names, record)
            if field not in ("", *NULL_TOKENS)
        }
        for record in records
        if len(record) <= len(column_names)
    ]
    rows = [tuple(map(row.get, REPORT_SOURCES[source].names)) for row in valid_records]
    return rows, len(records) - len(valid_records)


def make_export(spark, rows) -> Export:
    return Export.from_texts(
        create_local_df(
            spark, rows, "file_id bigint, source_name string, csv_text string"
        )
    )


def awkward_file(seed: int) -> str:
    rng = random.Random(seed)
    columns = [
        "Advertiser_ID",
        "ADVERTISER_NAME",
        "Week Start Date",
        "Spend_(USD)",
        "Spend, EUR",
    ]
    header = rng.sample(columns, rng.randint(2, 5))
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "\ufeff", line_ending, f"\ufeff{line_ending}"]))
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(60):
        writer.writerow(
            rng.choices(
                EDGE_CASE_FIELDS, k=len(header) + rng.choice([0, 0, 0, -1, -2, 1, 3])
            )
        )
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


@pytest.fixture(params=["table", "whole files", "splits"])
def load_weekly(request, spark, tmp_path):
    """For each read mode, return a loader that parses weekly spend CSV bytes into accepted and rejected records."""

    def load_files(session, contents):
        for file_id, content in enumerate(contents):
            (tmp_path / f"part {file_id} advertiser-weekly-spend.csv").write_bytes(
                content
            )
        if request.param == "table":
            binary_df = create_local_df(
                session, enumerate(contents), "file_id bigint, content binary"
            )
            text_df = binary_df.selectExpr(
                "file_id",
                "'weekly_spend' AS source_name",
                "string(content) AS csv_text",
            )
            export = Export.from_texts(text_df)
        else:
            export = Export.from_folder(session, str(tmp_path))
        accepted_df = export.accepted(
            "weekly_spend", export.layouts()["weekly_spend"].width
        ).drop("file")
        return Counter(map(tuple, accepted_df.collect())), export.rejected().collect()

    isolated_session = spark.newSession()
    if request.param == "splits":
        isolated_session.conf.set("spark.sql.files.maxPartitionBytes", 700)
        isolated_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    return partial(load_files, isolated_session)


def test_edge_case_files_round_trip(load_weekly):
    texts = [awkward_file(seed) for seed in range(12)] + [
        "\n",
        "Advertiser_ID\n",
        "\n" * 2000 + "Advertiser_ID\nlate",
    ]
    accepted, rejected = load_weekly([text.encode() for text in texts])
    expected = [parse_with_python(text, "weekly_spend") for text in texts]
    assert accepted == Counter(row for rows, _ in expected for row in rows)
    assert len(rejected) == sum(count for _, count in expected) > 0


def test_stray_quotes_and_invalid_utf8_do_not_drop_records(load_weekly):
    valid_lines = [f"r{i},name,{i}".encode() for i in range(500)]
    lines = [
        b'a,5" screen,1',
        *valid_lines,
        b'b,7" and 9"" wide,2',
        b'c,x"y,"3,4"',
        *valid_lines,
        b"d,caf\xe9,3\xe9",
        b'e,6",5',
    ]
    content = b"\r\n".join([b"Advertiser_ID,Advertiser_Name,Spend_USD", *lines, b""])
    accepted, rejected = load_weekly([content])
    assert accepted == Counter(
        parse_with_python(content.decode(errors="replace"), "weekly_spend")[0]
    )
    assert accepted.total() == len(lines) and not rejected


def test_unclosed_quote_rejects_only_affected_line(load_weekly):
    valid_lines = [f"r{i},name,{i}" for i in range(1_000)]
    unclosed = [
        'a,"closed wrongly much later,1',
        'c,"closed wrongly,3',
        'f,"never closed,6',
    ]
    lines = [
        unclosed[0],
        *valid_lines,
        'b,5" wide,2',
        unclosed[1],
        'd,"x, y",4',
        'e,"Big" Deal,5',
        unclosed[2],
        "g,last,7",
    ]
    accepted, rejected = load_weekly(
        ["\n".join(["Advertiser_ID,Advertiser_Name,Spend_USD", *lines]).encode()]
    )
    assert sorted((row.record, row.reason) for row in rejected) == [
        (line, "unclosed quote") for line in unclosed
    ]
    assert accepted.total() == len(lines) - len(unclosed)
    assert {("b", "2"), ("d", "4"), ("e", "5"), ("g", "7")} < {
        (row[0], row[-1]) for row in accepted
    }


def to_csv_text(rows, line_ending="\n") -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_ending).writerows(
        [["Advertiser_ID", "Advertiser_Name", "Spend_USD"], *rows]
    )
    return buffer.getvalue()


def test_long_multiline_fields_and_unicode_characters_round_trip(load_weekly):
    embedded_csv = "\n".join(f"l{i},inner,{i}" for i in range(5_000))
    long_fields = [
        ["a", embedded_csv, "1"],
        ["b", '\r\n\n"",\n' * 900, "\n" * 2_000],
        ["c", "plain", "3"],
    ]
    # A parser that starts in the wrong quote state reads these closing quotes as opening quotes and never recovers.
    ambiguous_rows = [[f"m{i}", ",\n,", ",\n" * (i % 3)] for i in range(400)] + [
        ["\n"]
    ] * 600
    code_points = [
        chr(code)
        for code in (*range(0x300), *range(0x2000, 0x2070), *range(0xFE00, 0x10010))
    ]
    unicode_rows = [
        [f"{char}a", f"x{char}y", char] for char in code_points if char != "\r"
    ]
    texts = [
        to_csv_text(long_fields),
        to_csv_text(long_fields, "\r\n"),
        to_csv_text(ambiguous_rows),
        to_csv_text(unicode_rows),
    ]
    accepted, rejected = load_weekly([text.encode() for text in texts])
    assert accepted == Counter(
        row for text in texts for row in parse_with_python(text, "weekly_spend")[0]
    )
    assert (
        accepted.total() == 6 + len(ambiguous_rows) + len(unicode_rows) and not rejected
    )


def test_split_reads_match_whole_file_reads_on_malformed_quotes(spark, tmp_path):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 97)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    tokens = ['"', '""', ',"', '",', ",", "a", "\n", "\n", "\r\n"]
    texts = [
        "".join(rng.choices(tokens, [rng.random() for _ in tokens], k=500))
        for _ in range(30)
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    whole_export = make_export(
        spark, [(file_id, "", text) for file_id, text in enumerate(texts)]
    )
    split_export = Export.from_folder(session, str(tmp_path))

    def count_rows(df, *columns):
        file_id_col = regexp_extract(
            col("file").cast("string"), r"([0-9]+)(\.csv)?$", 1
        )
        return Counter(df.select(file_id_col, *columns).collect())

    assert count_rows(split_export.records, "record", "unclosed") == count_rows(
        whole_export.records, "record", "unclosed"
    )
    header_export = Export.from_folder(session, str(tmp_path), only_headers=True)
    header_json = to_json("header")
    assert (
        count_rows(header_export.files, header_json)
        == count_rows(split_export.files, header_json)
        == count_rows(whole_export.files, header_json)
    )


def test_infers_source_from_file_or_folder_name(spark):
    source_by_path = {
        "/d/ads-advertiser-geo-spend.csv": "advertiser_geo_spend",
        "/d/ads-geo-spend.csv": "geo_spend",
        "/d/ads-updated.csv": "last_updated",
        "/d/last_updated.csv": "last_updated",
        "/d/creative_stats/17.csv": "creative_stats",
        "/d/creative_stats/old/17.csv": "",
        "/d/ads-top-keywords.csv": "",
    }
    paths_df = create_local_df(
        spark, [(path,) for path in source_by_path], "path string"
    )
    assert (
        dict(paths_df.select("path", infer_source_name(col("path"))).collect())
        == source_by_path
    )


def test_loads_creative_files_from_sample_export(spark, small_tables):
    files = pq.read_table(f"{small_tables}/export_files.parquet").to_pylist()
    texts = [
        file["csv_text"] for file in files if file["source_name"] == "creative_stats"
    ]
    expected = [
        row for text in texts for row in parse_with_python(text, "creative_stats")[0]
    ]
    actual = loading.load_creative_files(spark, small_tables).collect()
    assert Counter(row[:-2] for row in actual) == Counter(row[:-2] for row in expected)
    numeric_rows = (
        row for row in expected if all(bound and bound.isdigit() for bound in row[-2:])
    )
    expected_bounds = Counter(
        (row[0], int(row[-2]), int(row[-1])) for row in numeric_rows
    )
    assert expected_bounds and expected_bounds <= Counter(
        (row[0], *row[-2:]) for row in actual
    )


def test_rejected_records_and_header_audit_on_sample_export(spark, small_tables):
    files = pq.read_table(f"{small_tables}/export_files.parquet").to_pylist()
    files = [file for file in files if file["source_name"] in REPORT_SOURCES]
    reject_counts = Counter(
        {
            file["file_id"]: parse_with_python(file["csv_text"], file["source_name"])[1]
            for file in files
        }
    )
    rejected = loading.rejected_export_records(spark, small_tables).collect()
    assert Counter(row.file_id for row in rejected) == +reject_counts
    assert all(
        row.field_count == len(next(csv.reader([row.record]))) > row.header_fields
        for row in rejected
    )

    headers = [
        (file["source_name"], set(read_with_python(file["csv_text"])[0]))
        for file in files
    ]
    files_with_column = Counter(
        (source, name) for source, header in headers for name in header
    )
    audit = loading.export_header_audit(spark, small_tables).collect()
    assert (
        +Counter(
            {(row.source_name, row.column_name): row.files_with_column for row in audit}
        )
        == files_with_column
    )
    assert {row.source_name: row.files_total for row in audit} == Counter(
        file["source_name"] for file in files
    )


def test_header_audit(spark):
    rows = [
        (
            1,
            "weekly_spend",
            '\ufeff\n"Advertiser ID",Spend_USD,Spend_(EUR),Spend_USD\r\nx,1,2,3',
        ),
        (2, "weekly_spend", "advertiser_id\n"),
        (3, "last_updated", ""),
        (4, "keywords", "Keyword\n"),
    ]
    audit_df = make_export(spark, rows).header_audit()
    assert sorted(audit_df.collect()) == [
        ("last_updated", "report_data_updated_time_pt", 1, 0, "missing"),
        ("weekly_spend", "advertiser_id", 2, 2, "kept"),
        ("weekly_spend", "advertiser_name", 2, 0, "missing"),
        ("weekly_spend", "spend_eur", 2, 1, "dropped"),
        ("weekly_spend", "spend_usd", 2, 1, "partial"),
        ("weekly_spend", "week_start_date", 2, 0, "missing"),
    ]


def test_reload_overwrites_tables_and_appends_to_snapshot_log(spark, tmp_path, caplog):
    download_dir = tmp_path / "download"
    output_dir = str(tmp_path / "tables")
    download_dir.mkdir()
    (download_dir / "ads-advertiser-stats.csv").write_text(
        "Spend_USD,Advertiser_ID\n5,a\nNA,b\n1,c,\n7\n"
    )
    (download_dir / "ads-updated.csv").write_text(
        "Report_Data_Updated_Time (PT)\n2025-02-23 06:15:00\n"
    )
    (download_dir / "ads-geo-spend.csv").write_text("Unwanted\n1\n")
    for _ in range(2):
        report = {
            row.source_name: row[1:]
            for row in load.load_export(spark, str(download_dir), output_dir).collect()
        }
    assert report["advertiser_stats"] == (
        "loaded",
        3,
        1,
        2,
        2,
        "advertiser_name,elections,regions,total_creatives",
    )
    assert report["last_updated"] == ("loaded", 1, 0, 1, 0, "")
    assert report["geo_spend"][:5] == ("loaded", 1, 0, 0, 0)
    assert report["weekly_spend"] == ("skipped", None, None, None, None, None)
    assert "no file of weekly_spend" in caplog.text
    store = TableStore(spark, output_dir)
    assert set(store.read("advertiser_stats").collect()) == {
        ("a", "5"),
        ("b", None),
        (None, "7"),
    }
    (rejected,) = store.read(load.REJECTED_RECORDS).collect()
    assert rejected.record == "1,c," and rejected.file.endswith(
        "ads-advertiser-stats.csv"
    )
    log_entries = [row[::2] for row in sorted(load.read_snapshot_log(store).collect())]
    assert log_entries == [
        (snapshot_id, "2025-02-23 06:15:00") for snapshot_id in (1, 2)
    ]


def test_snapshot_log(spark, odd_tables):
    snapshot_ids, timestamps, report_dates = zip(
        *sorted(loading.snapshot_log_append(spark, odd_tables).collect())
    )
    assert snapshot_ids == (1, 2, 3)
    assert list(timestamps) == sorted(timestamps)
    assert report_dates == ("2025-01-05 06:15:00", "unknown", "2025-01-05 06:15:00")


def test_unreadable_report_date(spark, tmp_path):
    (tmp_path / "last_updated.parquet").write_text("deliberately not Parquet")
    assert load.read_report_date(TableStore(spark, tmp_path)) == "unknown"
