"""Streaming results must match the batch SQL regardless of arrival order, batching and restarts."""

import zlib
from datetime import date

import pyarrow.parquet as pq
import pytest

from siltworks.plain_sql import load_sql
from siltworks.plans.ads.models import build_dimension
from siltworks.sources.raw import read_raw, table_path
from siltworks.sources.snapshots import stream_snapshots, write_snapshot
from siltworks.streaming.ads import DailySpend, MartUpsert
from siltworks.streaming.claims import CurrentClaims, LoadChecks, append_bronze
from siltworks.streaming.landing import ErrorRates, ReportLanding
from siltworks.streaming.runner import stream_raw
from tests.rows import (
    NO_DATA_MARKER,
    make_ad_row,
    make_timestamp,
    make_page_json,
    make_raw_df,
    report,
    make_response_row,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    stopped_before_publishing,
)


def land_half(tables, table_name, input_dir, bucket, hash_columns=None):
    """Split a table into two hash buckets and write the given bucket to ``input_dir``.

    Rows with equal values in ``hash_columns`` (all columns by default) share a bucket.
    """
    table = pq.read_table(table_path(tables, table_name))
    rows = table.select(hash_columns or table.column_names).to_pylist()
    input_dir.mkdir(exist_ok=True)
    bucket_table = table.filter(
        [zlib.crc32(repr(row).encode()) % 2 == bucket for row in rows]
    )
    pq.write_table(bucket_table, input_dir / f"{bucket}.parquet")


def run_with_restart(job, tables, table_name, input_dir, stop_at, hash_columns=None):
    land_half(tables, table_name, input_dir, 0, hash_columns)
    job.run(stream_raw(job.spark, str(input_dir), table_name))
    land_half(tables, table_name, input_dir, 1, hash_columns)
    with stopped_before_publishing(stop_at):
        job.run(stream_raw(job.spark, str(input_dir), table_name))
    job.run(stream_raw(job.spark, str(input_dir), table_name))
    return job.read()


@pytest.mark.parametrize(
    ("job_class", "name", "stop_at", "statement"),
    [
        (CurrentClaims, "claim_snapshots", "/current/", "claims_current"),
        (LoadChecks, "claim_snapshots", "/counts/", "load_checks"),
        (DailySpend, "ad_reports", "/totals/", "daily_account_spend"),
        (ReportLanding, "api_responses", "/facts/", "land_creative_performance"),
        (ErrorRates, "api_responses", "/counts/", "hourly_error_rates"),
    ],
)
def test_stream_matches_batch(
    spark, tables, tmp_path, job_class, name, stop_at, statement
):
    job = job_class(spark, str(tmp_path / "job"))
    result_df = run_with_restart(job, tables, name, tmp_path / "inbox", stop_at)
    assert_same_rows(result_df, run_sql(load_sql(statement), tables))


def test_mart_upsert_keeps_latest_delivery_per_key(spark, tables, tmp_path):
    job = MartUpsert(
        spark,
        str(tmp_path / "job"),
        build_dimension(read_raw(spark, tables, "ad_objects")),
    )
    delivery_key_columns = ["sourcefile", "landed_at"]
    input_dir = tmp_path / "inbox"
    mart_df = run_with_restart(
        job, tables, "ad_reports", input_dir, "/mart/", delivery_key_columns
    )
    assert_same_rows(mart_df, run_sql(load_sql("mart_of_all_deliveries"), tables))
    assert job.refused.read().count() == job.refused.read().distinct().count()
    assert set(collect_sorted_rows(job.refused.read(), "refusal")) == {
        ("null_key",),
        ("repeated_key",),
    }


def test_bronze_ingests_each_line_exactly_once(spark, tables, tmp_path):
    input_dir = tmp_path / "inbox"
    for bucket in (0, 1):
        land_half(tables, "claim_snapshots", input_dir, bucket)
    for _ in range(2):
        stream_df = stream_raw(
            spark, str(input_dir), "claim_snapshots", files_per_batch=1
        )
        bronze_df = append_bronze(stream_df, str(tmp_path / "job"))
    assert_same_rows(bronze_df, run_sql(load_sql("claims_bronze"), tables))


def test_snapshot_log_can_be_streamed(spark, tmp_path):
    log_path = str(tmp_path / "log")
    job = CurrentClaims(spark, str(tmp_path / "job"))
    for day in (2, 1):
        write_snapshot(
            make_df(spark, "TYPE string", [(f"day {day}",)]),
            log_path,
            make_timestamp(day),
            "claims",
        )
        job.run(stream_snapshots(spark, log_path, files_per_batch=10))
    assert collect_sorted_rows(
        job.read(), "item_key_version", "converted_at", "type"
    ) == [(2, make_timestamp(2), "day 2")]


def test_daily_spend_retracts_overwritten_deliveries(spark, tmp_path):
    job = DailySpend(spark, str(tmp_path))

    def apply_batch_and_get_clicks(batch_id, payload, landed_at):
        job.apply(
            make_raw_df(
                spark, "ad_reports", [make_ad_row("f", "1", payload, landed_at)]
            ),
            batch_id,
        )
        return collect_sorted_rows(job.read(), "clicks")

    with pytest.raises(Exception, match="does not fit"):
        apply_batch_and_get_clicks(0, report(clicks="many"), make_timestamp(1))
    assert apply_batch_and_get_clicks(1, report(clicks=2), make_timestamp(3)) == [(2,)]
    assert apply_batch_and_get_clicks(2, report(clicks=2), make_timestamp(3)) == [(4,)]
    assert apply_batch_and_get_clicks(3, NO_DATA_MARKER, make_timestamp(4)) == []
    assert apply_batch_and_get_clicks(4, report(clicks=9), make_timestamp(2)) == []


def test_stale_response_does_not_repopulate_cleared_day(spark, tmp_path):
    job = ReportLanding(spark, str(tmp_path))
    day = date(2024, 3, 1)
    failed_response = make_response_row(3, "creativeperformance", None, day=day)
    for response_number, body in (
        (2, make_page_json()),
        (1, make_page_json({"pivotValue": "stale"})),
    ):
        rows = [
            make_response_row(response_number, "creativeperformance", body, day=day),
            failed_response,
        ]
        job.apply(make_raw_df(spark, "api_responses", rows), 2 - response_number)
    assert job.read().isEmpty() and job.zone.lines(job.report).read().isEmpty()
    assert job.zone.quarantine.read().count() == 1
