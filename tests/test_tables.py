import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siltworks import scratch
from siltworks.session import session_settings
from siltworks.sources.layouts import by_day, by_hash
from siltworks.sources.tables import BUCKETS_CONFIG_KEY, PartitionedTable, Table
from tests.support import (
    before_each_write,
    list_data_files,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    stopped_before_publishing,
)

SCHEMA = "key string, value int"
DAILY_ROWS = [("2024-01-01", 1), ("2024-01-02", 2)]


@pytest.fixture
def table(spark, tmp_path):
    empty_table = PartitionedTable(spark, str(tmp_path / "a table"), by_day("key"))
    return empty_table.replace(make_df(spark, SCHEMA, DAILY_ROWS))


@pytest.mark.parametrize("layout", [by_day, by_hash])
def test_layout_column_round_trips_arbitrary_strings(spark, tmp_path, layout):
    keys = [
        None,
        "",
        " a ",
        "0450",
        "a/b=c",
        "é🚀",
        "x" * 5000,
        "2024-01-01",
        "2024-01-01 late",
    ]
    rows = [(key, 1) for key in keys]
    target = PartitionedTable(spark, str(tmp_path), layout("key"))
    target.replace(make_df(spark, SCHEMA, rows))
    assert (
        collect_sorted_rows(target.read())
        == read_parquet_rows(target)
        == sort_rows(rows)
    )


@pytest.mark.parametrize("layout", [by_day, by_hash])
def test_files_are_sorted_for_data_skipping(spark, tmp_path, layout):
    df = make_df(
        spark,
        SCHEMA,
        [(day, n * 37 % 100) for n in range(100) for day, _ in DAILY_ROWS],
    )
    PartitionedTable(spark, str(tmp_path), layout("key", "value")).replace(df)
    files = [pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")]
    sort_keys = [("key", "ascending"), ("value", "ascending")]
    assert files and all(file == file.sort_by(sort_keys) for file in files)


def read_parquet_rows(table):
    return collect_sorted_rows(table.spark.read.parquet(table.path), "key", "value")


def test_replace_removes_old_rows_for_all_readers(spark, table):
    table.replace(make_df(spark, SCHEMA, DAILY_ROWS[1:]))
    assert (
        read_parquet_rows(table)
        == collect_sorted_rows(table.register("by_name"), "key", "value")
        == DAILY_ROWS[1:]
    )
    assert len(list_data_files(table.path)) == 1
    table.replace(make_df(spark, SCHEMA, []))
    reloaded_df = PartitionedTable(spark, table.path, table.layout).read()
    assert (read_parquet_rows(table), reloaded_df.columns) == ([], ["key", "value"])


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(make_df(spark, SCHEMA, DAILY_ROWS))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("layout", [by_day, by_hash])
def test_filter_on_layout_column_prunes_partitions(spark, tmp_path, layout):
    target = PartitionedTable(spark, str(tmp_path), layout("key"))
    filtered_df = (
        target.replace(make_df(spark, SCHEMA, DAILY_ROWS))
        .read()
        .filter("key = '2024-01-02'")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*by_key#\d+ = \d", get_physical_plan(filtered_df)
    )
    assert collect_sorted_rows(filtered_df) == DAILY_ROWS[1:]


def test_upsert_rewrites_only_changed_partitions(spark, table):
    first_day_files = list_data_files(f"{table.path}/by_key=2024-01-01")
    updates = [DAILY_ROWS[0], ("2024-01-02", 9)]
    table.upsert(make_df(spark, SCHEMA, updates), ["key"])
    files = list_data_files(table.path)
    assert (
        read_parquet_rows(table) == updates
        and collect_sorted_rows(table.read(["2024-01-02"])) == updates[1:]
    )
    assert first_day_files < files and len(files) == 2
    assert (
        list_data_files(table.upsert(make_df(spark, SCHEMA, updates), ["key"]).path)
        == files
    )


def test_upsert_arranged_into_new_table_shuffles_once(spark, tmp_path):
    df = make_df(spark, SCHEMA, [*DAILY_ROWS, (None, 3), ("twice", 4), ("twice", 5)])
    target = PartitionedTable(spark, str(tmp_path), by_day("key"))
    plans = []
    with before_each_write(
        lambda output_df, _: plans.append(get_physical_plan(output_df))
    ):
        valid_df, rejected_df = target.arrange_mergeable(df, "key")
        target.upsert_arranged(valid_df, ["key"])
    assert (
        "".join(plans).count("Exchange") == 1
        and read_parquet_rows(target) == DAILY_ROWS
    )
    expected_rejections = [(3, "null_key"), (4, "repeated_key"), (5, "repeated_key")]
    assert collect_sorted_rows(rejected_df, "value", "refusal") == expected_rejections


@pytest.mark.parametrize("others", [1, 20])
def test_upsert_arranged_preserves_other_keys_and_unchanged_partitions(
    spark, table, others
):
    unchanged_rows = [(f"2024-01-02 #{i}", 0) for i in range(others)]
    table.replace(make_df(spark, SCHEMA, DAILY_ROWS + unchanged_rows))
    first_day_files = list_data_files(f"{table.path}/by_key=2024-01-01")
    updates = [DAILY_ROWS[0], ("2024-01-02", None), ("2024-01-03", 3)]
    table.upsert_arranged(
        table.arrange_mergeable(make_df(spark, SCHEMA, updates), "key")[0], ["key"]
    )
    assert read_parquet_rows(table) == sort_rows(
        updates + unchanged_rows
    ) and first_day_files < list_data_files(table.path)


@pytest.mark.parametrize(("others", "joins"), [(1, False), (20, True)])
def test_keep_latest_uses_join_only_for_small_batches(spark, table, others, joins):
    unchanged_rows, plans = [(f"2024-01-02 #{i}", 0) for i in range(others)], []
    table.replace(make_df(spark, SCHEMA, DAILY_ROWS + unchanged_rows))
    batch = [("2024-01-01", 0), ("2024-01-02", 8), ("2024-01-02", 9), ("2024-01-03", 3)]
    with before_each_write(
        lambda output_df, _: plans.append(get_physical_plan(output_df))
    ):
        table.keep_latest(make_df(spark, SCHEMA, batch), ["key"], ["value"])
    assert read_parquet_rows(table) == sort_rows(
        [DAILY_ROWS[0], *batch[2:], *unchanged_rows]
    )
    assert any("Join" in plan for plan in plans) == joins


def test_small_merge_does_not_shuffle_unchanged_rows(spark, table):
    updates_df = make_df(spark, SCHEMA, [("2024-01-02", 9)])
    plans = {}
    with before_each_write(
        lambda output_df, path: plans.update({path: get_physical_plan(output_df)})
    ):
        table.merge(updates_df, ["key"], lambda _: updates_df)
    unshuffled_plan, _, shuffled_plan = plans[f"{table.path}/_staged/rows"].partition(
        "- Exchange"
    )
    assert "FileScan" in unshuffled_plan and "FileScan" not in shuffled_plan


@pytest.mark.parametrize(
    "stop_at",
    ["_staged/rows/_ready", "a table", "by_key=2024-01-01", "_staged/rows/_done"],
)
def test_interrupted_or_replayed_batch_is_applied_exactly_once(spark, table, stop_at):
    table.replace(
        make_df(spark, SCHEMA, DAILY_ROWS).withColumn("batch", F.lit(0).cast("long"))
    )

    def apply_batch():
        def decrement_values(existing_df):
            return existing_df.withColumn("value", F.col("value") - 1).filter(
                "value > 0"
            )

        table.merge(
            make_df(spark, SCHEMA, DAILY_ROWS), ["key"], decrement_values, batch=1
        )

    with stopped_before_publishing(stop_at):
        apply_batch()
    apply_batch()
    apply_batch()
    assert read_parquet_rows(table) == [("2024-01-02", 1)]


def test_table_preserves_initial_bucket_count(spark, tmp_path):
    df = make_df(spark, SCHEMA, [(str(i), 0) for i in range(40)])
    target = PartitionedTable(spark, str(tmp_path), by_hash("key"))
    with session_settings(spark, {BUCKETS_CONFIG_KEY: "3"}):
        target.replace(df)
    target.upsert(df.withColumn("value", F.lit(1)), ["key"])
    assert target.partitions() == ["0-of-3", "1-of-3", "2-of-3"]
    assert collect_sorted_rows(target.read(), "value") == [(1,)] * 40


def test_read_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session(None))
    assert (
        scratch.get_shared_folder(make_cluster_session("hdfs:///shared"))
        == "hdfs:///shared"
    )
