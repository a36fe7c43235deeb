"""Run one Siltworks job. Every job can be run again after a stop."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.plans.ads.mart import build_mart
from siltworks.plans.ads.warehouse import RAW_TABLES, AdsWarehouse
from siltworks.plans.claims.fields import fields_with_scale
from siltworks.plans.claims.incremental import ClaimsHistory
from siltworks.plans.claims.refresh import refresh_claims
from siltworks.plans.claims.warehouse import ClaimsWarehouse
from siltworks.plans.defaults import LOOKBACK_DAYS
from siltworks.plans.landing.extract import ResponseLog, run_extract
from siltworks.plans.landing.platforms import build_platform_from_catalogue
from siltworks.plans.landing.zone import LandingZone
from siltworks.plans.publish import WAREHOUSE_INPUTS, Warehouse
from siltworks.plans.search_flow import PLATFORM, extract_to_mart
from siltworks.session import build_session
from siltworks.sources.raw import read_raw
from siltworks.streaming.ads import DailySpend, MartUpsert
from siltworks.streaming.claims import CurrentClaims, LoadChecks, append_bronze
from siltworks.streaming.landing import ErrorRates, ReportLanding
from siltworks.streaming.runner import FILES_PER_BATCH, stream_raw

# Each stream with the raw table whose schema its files have.
_STREAM_INPUT_TABLES = {
    "claims-bronze": "claim_snapshots",
    "claims-current": "claim_snapshots",
    "claims-load-checks": "claim_snapshots",
    "ads-mart": "ad_reports",
    "ads-daily-spend": "ad_reports",
    "report-landing": "api_responses",
    "api-error-rates": "api_responses",
}
_SELF_CONTAINED_STREAMS = {
    "claims-current": CurrentClaims,
    "claims-load-checks": LoadChecks,
    "ads-daily-spend": DailySpend,
    "report-landing": ReportLanding,
    "api-error-rates": ErrorRates,
}


def claims_refresh(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the CSV extract, rebuild all claims tables and check them."""
    refresh_claims(
        ClaimsWarehouse(spark, args.output),
        args.extract,
        args.snapshots,
        args.load_time,
        archive=(
            read_raw(spark, args.archive, "claim_snapshots") if args.archive else None
        ),
        fields=fields_with_scale(args.amount_scale),
    )


def claims_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge snapshot files that are new or late into the stored claim history."""
    ClaimsHistory(spark, args.output).merge(
        read_raw(spark, args.tables, "claim_snapshots")
    )


def ads_mart(spark: SparkSession, args: Namespace) -> None:
    """Stage the raw ad tables, build fact and dimension, merge the mart and check it."""
    raw = {name: read_raw(spark, args.tables, name) for name in RAW_TABLES}
    build_mart(AdsWarehouse(spark, args.output), raw, exact_markers=args.exact_markers)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Build the claims and ad tables, and register them by name in a database."""
    Warehouse(spark, args.output, args.database).build(
        *(read_raw(spark, args.tables, name) for name in WAREHOUSE_INPUTS)
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Land the recorded responses of the professional platform."""
    zone = LandingZone(spark, args.output, lookback_days=args.lookback_days)
    zone.land(read_raw(spark, args.tables, "api_responses"))


def extract(spark: SparkSession, args: Namespace) -> None:
    """Fetch and land a platform's accounts through your own API client."""
    zone, log, logins = _extract_inputs(spark, args)
    run_extract(
        zone,
        log,
        logins,
        pkgutil.resolve_name(args.connect),
        args.today,
        args.connections,
    )


def search_to_mart(spark: SparkSession, args: Namespace) -> None:
    """Fetch and land the search platform, then merge the landed ads into the mart and check it."""
    zone, log, logins = _extract_inputs(spark, args)
    warehouse = AdsWarehouse(spark, args.warehouse)
    connect = pkgutil.resolve_name(args.connect)
    extract_to_mart(zone, log, warehouse, logins, connect, args.today, args.connections)


def _extract_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[LandingZone, ResponseLog, DataFrame]:
    platform = build_platform_from_catalogue(
        read_raw(spark, args.tables, "ad_entities"), args.platform
    )
    logins = read_raw(spark, args.tables, "ad_accounts").filter(
        F.col("platform") == args.platform
    )
    zone = LandingZone(spark, args.output, platform, args.lookback_days)
    return zone, ResponseLog(spark, args.log), logins


def stream(spark: SparkSession, args: Namespace) -> None:
    """Fold the Parquet files that have landed since the last run into a stream's tables."""
    rows = stream_raw(
        spark, args.inbox, _STREAM_INPUT_TABLES[args.name], args.files_per_batch
    )
    if args.name == "claims-bronze":
        append_bronze(rows, args.output)
    elif args.name == "ads-mart":
        if args.ads_warehouse is None:
            raise SystemExit("the ads-mart stream needs --ads-warehouse")
        MartUpsert(
            spark, args.output, AdsWarehouse(spark, args.ads_warehouse).dim.read()
        ).run(rows)
    else:
        _SELF_CONTAINED_STREAMS[args.name](spark, args.output).run(rows)


def query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a ready-made query to a new Parquet folder."""
    subject, _, name = args.name.partition(".")
    run = pkgutil.resolve_name(f"siltworks.plans.{subject}.queries:{name}")
    run(spark, args.tables).write.parquet(args.output)


def argument_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="siltworks", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit chose"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job, reads_tables: bool = True) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        if reads_tables:
            options.add_argument("--tables", required=True, help="folder of raw tables")
        options.add_argument(
            "--output", required=True, help="folder that the job writes to"
        )
        return options

    options = command(claims_refresh, reads_tables=False)
    options.add_argument(
        "--extract", required=True, help="headed CSV file, or a folder of them"
    )
    options.add_argument("--snapshots", required=True, help="root of the snapshot log")
    options.add_argument("--load-time", required=True, type=datetime.fromisoformat)
    options.add_argument(
        "--archive", help="folder of raw tables with compacted earlier loads"
    )
    options.add_argument(
        "--amount-scale", type=int, default=0, help="decimals kept in amounts"
    )

    command(claims_merge)
    command(ads_mart).add_argument(
        "--exact-markers",
        action="store_true",
        help='keep real ads whose text says "no data"',
    )
    command(publish).add_argument("--database", required=True)
    command(land).add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)

    def fetching_command(job) -> ArgumentParser:
        options = command(job)
        options.add_argument(
            "--connect", required=True, help="module:function that opens a client"
        )
        options.add_argument(
            "--log", required=True, help="this run's responses; reuse to restart"
        )
        options.add_argument("--today", required=True, type=date.fromisoformat)
        options.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
        options.add_argument(
            "--connections", type=int, help="most calls in flight at once"
        )
        return options

    fetching_command(extract).add_argument("--platform", required=True)

    options = fetching_command(search_to_mart)
    options.set_defaults(platform=PLATFORM)
    options.add_argument("--warehouse", required=True, help="folder of the ad tables")

    options = command(stream, reads_tables=False)
    options.add_argument("name", choices=_STREAM_INPUT_TABLES)
    options.add_argument(
        "--inbox", required=True, help="folder in which Parquet files land"
    )
    options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    options.add_argument(
        "--ads-warehouse", help="output of ads-mart, for its ad dimension"
    )

    command(query).add_argument(
        "name", help="subject.query, such as claims.claims_episodes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = argument_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("siltworks").setLevel(logging.INFO)
    args.job(build_session(args.master), args)
