import csv
import gzip
import os
import random
from datetime import datetime

import pytest

from siltworks.plans.claims.models import build_bronze
from siltworks.session import session_settings
from siltworks.sources import snapshots
from siltworks.sources.catalog import register_text_table
from siltworks.sources.csv_extract import read_csv_extract
from siltworks.sources.tsv import read_tsv, write_tsv
from tests.support import (
    make_df,
    sort_rows,
    collect_sorted_rows,
    stopped_before_publishing,
)

HEADER = ["ID", "Code/Text", "a.b"]
NOON = datetime(2024, 1, 1, 12)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_matches_standard_library(spark, tmp_path, line_end):
    rng = random.Random(4)
    fragments = [
        "",
        "",
        "0450",
        "NA",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "é🚀",
        "#",
        "x" * 150,
    ]
    records = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.randrange(6))
        ]
        for _ in range(1500)
    ]
    for name, quoting in (("a", csv.QUOTE_MINIMAL), ("b", csv.QUOTE_ALL)):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
                [HEADER, *records]
            )
    padded_records = [
        tuple(value or None for value in (*record, "", "")[:3])
        for record in records
        if 0 < len(record) <= 3
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        extract = read_csv_extract(spark, str(tmp_path))
        assert extract.records.columns == HEADER
        assert collect_sorted_rows(extract.records) == sort_rows(2 * padded_records)
        assert extract.overlong.count() == 2 * sum(
            len(record) > 3 for record in records
        )


@pytest.mark.parametrize("split_bytes", ["5", "1m"])
def test_csv_parsing_is_consistent_across_split_sizes_and_line_endings(
    spark, tmp_path, split_bytes
):
    (tmp_path / "a.csv").write_bytes(
        b'\nA,B\n5" pad,1\nb,2\n"c\n\nlong, ""one""\n"x,3\nd,4'
    )
    (tmp_path / "b.csv").write_bytes(b'A,B\r\n"x\r\ny",5\r\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records = collect_sorted_rows(
            read_csv_extract(spark, str(tmp_path)).records, "B", "A"
        )
    assert records == list(
        zip("12345", ['5" pad', "b", 'c\n\nlong, "one"\nx', "d", "x\r\ny"])
    )


@pytest.mark.parametrize(("ending", "limit"), [("", 1000), ('"\n', 100)])
def test_unclosed_or_oversized_quoted_field_raises(spark, tmp_path, ending, limit):
    (tmp_path / "a.csv").write_text('A,B\n"open,1\n' + "b,2\n" * 50 + ending)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        with pytest.raises(Exception, match="not closed"):
            read_csv_extract(spark, str(tmp_path), max_record_bytes=limit)


def test_mismatched_csv_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv_extract(spark, str(tmp_path)).records.collect()


def test_snapshots_are_atomic_immutable_and_named_by_load_time(spark, tmp_path):
    root = tmp_path / "a+b 100%"
    external_snapshot_dir = root / "2023-12-31 23:59:59.9996"
    external_snapshot_dir.mkdir(parents=True)
    (external_snapshot_dir / "old.json").write_text("\n{broken\n")
    df = make_df(spark, "`a/b` string, c string", [('é/"', None), ("2", "")])
    with stopped_before_publishing("2024-01-01"):
        snapshots.write_snapshot(df, str(root), NOON, "x")
    assert not snapshots.has_snapshot(spark, str(root), NOON)
    snapshots.write_snapshot(df, str(root), NOON, "x")
    with pytest.raises(FileExistsError):
        snapshots.write_snapshot(df, str(root), NOON, "x")

    bronze_df = build_bronze(snapshots.read_snapshots(spark, str(root)))
    assert collect_sorted_rows(bronze_df, "converted_at", "json_payload") == [
        (datetime(2024, 1, 1), ""),
        (datetime(2024, 1, 1), "{broken"),
        (NOON, '{"a/b":"2","c":""}'),
        (NOON, '{"a/b":"é/\\"","c":null}'),
    ]
    paths = {
        path.partition(str(root))[2]
        for (path,) in collect_sorted_rows(bronze_df, "_path")
    }
    assert paths == {
        "/2023-12-31 23:59:59.9996/old.json",
        "/2024-01-01 12:00:00/x.json",
    }


def test_reregistering_source_table_keeps_files_and_discovers_new_ones(spark, tmp_path):
    root = tmp_path / "it's here"
    for expected_count, load_dir in enumerate(["first", "second"], start=1):
        (root / load_dir).mkdir(parents=True)
        (root / load_dir / "x.json").write_text("{}\n")
        assert (
            snapshots.register_snapshots(spark, "snapshot_log", str(root)).count()
            == expected_count
        )
    assert spark.table("snapshot_log").columns == ["json_payload"]


def test_source_table_resolves_relative_path_and_rejects_missing_path(spark, tmp_path):
    (tmp_path / "x.json").write_text("{}\n")
    assert (
        register_text_table(spark, "nearby", os.path.relpath(tmp_path), "line").count()
        == 1
    )
    with pytest.raises(FileNotFoundError):
        register_text_table(spark, "nowhere", str(tmp_path / "missing"), "line")


def test_register_text_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="precious"):
        register_text_table(spark, "precious", str(tmp_path), "line")
    assert spark.table("precious").count() == 1


def test_tsv_round_trip_preserves_column_alignment(spark, tmp_path):
    rows = [(None, "a\tb\r\nc", ' "é\\ '), ("", None, None)]
    write_tsv(
        make_df(spark, "a string, b string, c string", rows), str(tmp_path / "lines")
    )
    result_df = read_tsv(spark, str(tmp_path / "lines"), ["a", "b", "c"])
    assert collect_sorted_rows(result_df) == [
        (None, None, None),
        (None, "a b  c", ' "é\\ '),
    ]
