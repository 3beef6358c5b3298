"""Tests for reading CSV directories from disk. The malformed lines are synthetic."""

import gzip

from creditroll.plans.catalog.loads import load_csv_folder
from creditroll.plans.ingest import csv_files
from creditroll.schema import FEED_HEADER
from creditroll.sources import csv_feed
from creditroll.sources.store import TableStore
from creditroll.sources.tables import read_feed
from tests.samples import format_csv_line
from tests.support import (
    assert_same_rows,
    make_feed_values,
    collect_sorted_rows,
    create_test_session,
)

HEADER = ",".join(FEED_HEADER.values())


def make_csv_record(**overrides):
    return format_csv_line(list(make_feed_values(**overrides).values()))


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        data = content.encode()
        (directory / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return str(directory)


def test_multi_partition_read_preserves_line_order_and_drops_only_header(
    spark, tmp_path
):
    session = create_test_session(spark, {"spark.sql.files.maxPartitionBytes": 2000})
    lines = [HEADER, *(make_csv_record(job=str(n)) for n in range(300))]
    csv_dir = write_files(tmp_path / "in", {"long.csv": "\n".join(lines)})
    csv_files.import_csv_folder(session, csv_dir, tmp_path / "data")
    imported = collect_sorted_rows(
        read_feed(spark, tmp_path / "data"), "line_no", "job"
    )
    assert_same_rows(imported, [(n + 2, str(n)) for n in range(300)])


def test_handles_crlf_bom_gzip_and_duplicate_file_names(spark, tmp_path):
    files = {
        "windows.csv": f"\ufeff{HEADER}\r\n{make_csv_record(known_for_titles='a,b')}\r\n\r\n",
        "packed.csv.gz": f"{HEADER}\n{make_csv_record()}\n",
        "monday/feed.csv": f"{HEADER}\n{make_csv_record()}\n{HEADER}",
        "tuesday/feed.csv": f"not,a,header\n{make_csv_record()}\ncut",
    }
    report_df = csv_files.check_csv_folder(
        spark, write_files(tmp_path / "in", files), tmp_path
    )
    assert collect_sorted_rows(report_df) == [
        ("feed.csv", "different", 1, 0, 1, 0),
        ("feed.csv", "expected", 2, 0, 0, 1),
        ("packed.csv.gz", "expected", 1, 0, 0, 0),
        ("windows.csv", "expected", 1, 1, 0, 0),
    ]
    malformed_df = spark.read.parquet(f"{tmp_path}/{csv_files.MALFORMED_TABLE}")
    assert collect_sorted_rows(malformed_df, "file_name", "line") == [
        ("feed.csv", "cut")
    ]


def test_load_orders_files_by_name_and_quarantines_invalid_rows(spark, tmp_path):
    files = {
        "b.csv": "\n".join(
            [
                HEADER,
                make_csv_record(primary_title="Last"),
                make_csv_record(nconst=r"\N"),
            ]
        ),
        "a.csv": "\n".join(
            [
                HEADER,
                '"unclosed',
                "",
                make_csv_record(),
                make_csv_record(primary_title="Earlier"),
            ]
        ),
    }
    load_csv_folder(spark, write_files(tmp_path / "in", files), tmp_path / "out")
    store = TableStore(spark, tmp_path / "out")
    assert collect_sorted_rows(store.read("contents"), "primary_title") == [("Last",)]
    assert collect_sorted_rows(
        store.read("rejects"), "file_name", "reason", "line"
    ) == [
        ("a.csv", "malformed_line", '"unclosed'),
        ("b.csv", "missing_nconst", None),
    ]


def test_parse_by_header_prunes_unused_columns(spark, tmp_path):
    reversed_header = ",".join(reversed(FEED_HEADER.values()))
    files = {
        "plain.csv": f"{HEADER}\n{make_csv_record(tconst='tt1')}",
        "swapped.csv": f"{reversed_header}\n{format_csv_line(list(reversed(make_feed_values(tconst='tt2').values())))}",
        "renamed.csv": f"{HEADER.replace('tconst', 'key')}\n{make_csv_record(tconst='tt3')}",
    }
    text = csv_feed.read_text(spark.read, write_files(tmp_path, files))
    keys_df = csv_feed.parse_by_header(text).records.select("file_name", "tconst")
    assert dict(keys_df.collect()) == {
        "plain.csv": "tt1",
        "swapped.csv": "tt2",
        "renamed.csv": None,
    }
    scans = keys_df._jdf.queryExecution().sparkPlan().collectLeaves()
    scanned_columns = {
        name for i in range(scans.size()) for name in scans.apply(i).schema().names()
    }
    assert scanned_columns & FEED_HEADER.keys() == {"tconst", "category"}


def test_column_missing_from_all_headers_is_null(spark, tmp_path):
    files = {
        "renamed.csv": f"{HEADER.replace('tconst', 'key')}\n{make_csv_record(job='grip')}"
    }
    text = csv_feed.read_text(spark.read, write_files(tmp_path, files))
    assert collect_sorted_rows(
        csv_feed.parse_by_header(text).records, "tconst", "job"
    ) == [(None, "grip")]
