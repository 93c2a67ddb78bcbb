"""Test the CSV reader against Python's csv module using synthetic data, some of it deliberately malformed."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from indicator_mart import schemas
from indicator_mart.errors import MalformedQuoteError, MissingColumnsError
from indicator_mart.plans.downloads import load_downloads
from indicator_mart.queries import feed_audits, loads
from indicator_mart.sources import csv_files
from indicator_mart.sources.default_lookups import build_default_lookups
from indicator_mart.sources.tables import DataFolder
from tests.building import make_csv_text, make_feed_row, make_feed_files
from tests.comparing import assert_same_rows

REQUIRED = list(schemas.REQUIRED_HEADERS.values())
OPTIONAL = list(schemas.OPTIONAL_HEADERS.values())
HEADER = ",".join(REQUIRED)

EDGE_CASE_FILES = [
    None,
    "",
    "\N{BYTE ORDER MARK}",
    "\n\r\n",
    HEADER,
    f"\N{BYTE ORDER MARK}\r\n\n{HEADER}\r\n\r\n1,2,3,4,5,6,7\r\n\n",
    f'{HEADER}\n""\n \n,\nshort,record\n1,2,3,4,5,6,7,8,9\n#not a comment',
    f'{HEADER}\n"a,b","say ""hi""","\r\n\n"," \\",\\,"""","é\U0001f30d"',
    f'"{REQUIRED[0]}",{HEADER},{OPTIONAL[1]},"{REQUIRED[1]}"\n0,1,2,3,4,5,6,7,8,9\n0,1,2',
    f"{HEADER.lower()}\n1,2,3,4,5,6,7\n",
    f" {HEADER}\n1,2\n",
    f'{HEADER}\n5" pipe,"two\nlines",6" pipe\n7" pipe,"last"\r',
    f'{HEADER}\n"' + 'long, ""quoted""\n' * 5000 + '",2',
]


def parse_with_stdlib_csv(content: str | None) -> list[list[str]]:
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    return [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]


def expected_scan(contents: dict) -> list[tuple]:
    rows = []
    for file_id, content in contents.items():
        header, *records = parse_with_stdlib_csv(content)
        if set(REQUIRED) <= set(header):
            for record_no, record in enumerate(records, start=1):
                by_header = dict(zip(header, record + [""] * len(header)))
                rows.append(
                    (
                        file_id,
                        record_no,
                        *(by_header.get(h, "") for h in REQUIRED + OPTIONAL),
                    )
                )
    return rows


def expected_audit(contents: dict) -> list[tuple]:
    rows = []
    for file_id, content in contents.items():
        header, *records = parse_with_stdlib_csv(content)
        missing_counts = [
            len(set(columns) - set(header)) for columns in (REQUIRED, OPTIONAL)
        ]
        short_count = sum(len(record) < len(header) for record in records)
        long_count = sum(len(record) > len(header) for record in records)
        rows.append(
            (
                file_id,
                len(header),
                *missing_counts,
                len(records),
                short_count,
                long_count,
            )
        )
    return rows


def random_csv(seed: int, num_records: int) -> str:
    rng = random.Random(seed)
    tokens = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\n\n", "\\", ""]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(rng.sample([*REQUIRED, *OPTIONAL, "EXTRA"], 11))
    for _ in range(num_records):
        num_fields = rng.choice([0, 3, 11, 11, 11, 13])
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(num_fields)
        )
    return buffer.getvalue()


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_edge_case_and_random_files_match_stdlib_csv(spark):
    contents = dict(
        enumerate([*EDGE_CASE_FILES, *(random_csv(seed, 40) for seed in range(20))])
    )
    records = csv_files.extract_records(make_feed_files(spark, contents))
    assert_same_rows(csv_files.parse_records(records), expected_scan(contents))
    assert_same_rows(csv_files.audit_headers(records), expected_audit(contents))


def test_stored_downloads_match_stdlib_csv(spark, medium_dir):
    contents = dict(
        DataFolder(spark, medium_dir).feed_files.select("file_id", "content").collect()
    )
    assert_same_rows(loads.csv_scan(spark, medium_dir), expected_scan(contents))
    assert_same_rows(
        feed_audits.csv_header_audit(spark, medium_dir), expected_audit(contents)
    )


def test_lone_carriage_return_is_not_a_line_terminator(spark):
    records = csv_files.extract_records(
        make_feed_files(spark, {1: f"{HEADER}\na\rb,c\r\r\n"})
    )
    assert_same_rows(
        csv_files.parse_records(records).select("ref_area", "indicator"),
        [("a\rb", "c\r")],
    )


@pytest.mark.parametrize("whole_file_bytes", [10, csv_files.WHOLE_FILE_BYTES])
def test_whole_file_and_split_reads_return_same_records(
    own_session, tmp_path, whole_file_bytes
):
    own_session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    texts = [*EDGE_CASE_FILES[1:], random_csv(1, 600), random_csv(5, 600)]
    folder = write_files(
        tmp_path, {f"{n} x%.csv": text for n, text in enumerate(texts)}
    )
    records = csv_files.read_records(own_session, folder, whole_file_bytes).cache()
    files = records.filter("record_no = 0").select("file_id", "file_name").collect()
    contents = {
        file_id: texts[int(Path(name).name.split("%")[0])] for file_id, name in files
    }
    assert len(files) == len(texts)
    assert_same_rows(csv_files.parse_records(records), expected_scan(contents))
    assert_same_rows(csv_files.audit_headers(records), expected_audit(contents))


def test_export_is_ordered_by_path_then_record_number(own_session, tmp_path):
    own_session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    values_by_file = {
        "b.csv": range(3, 500),
        "a.csv": range(3),
        "c.csv": range(500, 520),
    }
    contents = {
        name: make_csv_text(
            *(make_feed_row(obs_value=str(n), data_source="two\nlines") for n in values)
        )
        for name, values in values_by_file.items()
    }
    feed = csv_files.read_export(own_session, write_files(tmp_path, contents), 5000)
    assert [int(row.obs_value) for row in feed.orderBy("seq").collect()] == list(
        range(520)
    )


@pytest.mark.parametrize(
    "content, missing", [(",".join(REQUIRED[1:]), REQUIRED[:1]), ("", REQUIRED)]
)
def test_read_export_raises_on_missing_required_column(
    spark, tmp_path, content, missing
):
    folder = write_files(
        tmp_path, {"a.csv": make_csv_text(make_feed_row()), "b.csv": content}
    )
    with pytest.raises(MissingColumnsError, match="b.csv") as exc_info:
        csv_files.read_export(spark, folder)
    assert exc_info.value.columns == missing


def test_read_export_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(MissingColumnsError):
        csv_files.read_export(spark, str(tmp_path))


def test_quote_in_unquoted_field_is_literal(spark):
    contents = {1: f'{HEADER}\n5" pipe,"a""b"\n6" pipe,c\n'}
    records = csv_files.extract_records(make_feed_files(spark, contents))
    assert_same_rows(csv_files.parse_records(records), expected_scan(contents))


@pytest.mark.parametrize("whole_file_bytes", [10, csv_files.WHOLE_FILE_BYTES])
def test_quote_handling_is_independent_of_file_size(
    own_session, tmp_path, target, whole_file_bytes
):
    own_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    rows = [
        make_feed_row(data_source="CELL" if n == 3 else "plain") for n in range(100)
    ]
    fields = {"pipe": '5" pipe', "open": '"never closed', "trailing": '"closed" early'}
    contents = {
        name: make_csv_text(*rows).replace("CELL", field)
        for name, field in fields.items()
    }
    contents["swallowing"] = contents["open"] + '"a,b",c\n"d'
    (tmp_path / "in").mkdir()
    folder = write_files(tmp_path / "in", contents)

    def load_files() -> list[tuple]:
        records = csv_files.read_records(own_session, folder, whole_file_bytes)
        ledger = load_downloads(
            records, build_default_lookups(own_session).catalog, target
        ).collect()
        return [
            (Path(row.file_name).name, row.status, row.rows_loaded) for row in ledger
        ]

    rejected = [(name, "bad_quote", 0) for name in ("open", "trailing", "swallowing")]
    assert_same_rows(load_files(), [("pipe", "loaded", 100), *rejected])
    feed = csv_files.read_export(own_session, f"{folder}/pipe", whole_file_bytes)
    assert feed.filter(col("data_source") == '5" pipe').count() == 1
    with pytest.raises(MalformedQuoteError, match="open"):
        csv_files.read_export(own_session, f"{folder}/open", whole_file_bytes)

    write_files(
        tmp_path / "in", {"pipe": contents["pipe"].replace('5" pipe', '6" pipe')}
    )
    assert_same_rows(load_files(), [*[("pipe", "loaded", 100)] * 2, *rejected])


def test_parse_records_raises_on_malformed_quote(spark):
    records = csv_files.extract_records(
        make_feed_files(spark, {1: f'{HEADER}\n"never closed'})
    )
    with pytest.raises(PySparkException, match=MalformedQuoteError.PROBLEM):
        csv_files.parse_records(records).collect()


def test_single_large_download_is_parsed_in_parallel(spark):
    records = csv_files.extract_records(
        make_feed_files(spark, {1: HEADER + "\n1,2" * 20_000})
    )
    partition_sizes = (
        csv_files.parse_records(records).groupBy(spark_partition_id()).count().collect()
    )
    assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)
