from decimal import Decimal

import pytest

from siltworks import cli
from siltworks.plans.claims.warehouse import ClaimsWarehouse
from siltworks.streaming.landing import ErrorRates
from tests.rows import make_raw_df, make_response_row
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_claims_refresh(spark, tmp_path):
    (tmp_path / "x.csv").write_text("CLAIM_ITEM_ID,CHARGE_AMT\n1,9.99\n")
    path_args = [
        f"--extract={tmp_path}/x.csv",
        f"--snapshots={tmp_path}/log",
        f"--output={tmp_path}",
    ]
    cli.main(
        [
            "claims-refresh",
            *path_args,
            "--load-time=2024-04-01 04:00",
            "--amount-scale=2",
        ]
    )
    fact_df = ClaimsWarehouse(spark, str(tmp_path)).fact_items.read()
    assert collect_sorted_rows(fact_df, "claim_item_id", "charge_amount") == [
        (1, Decimal("9.99"))
    ]


def test_stream(spark, tmp_path):
    make_raw_df(
        spark, "api_responses", [make_response_row(1, "ads", None)]
    ).write.parquet(f"{tmp_path}/in")
    cli.main(
        [
            "stream",
            "api-error-rates",
            f"--inbox={tmp_path}/in",
            f"--output={tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        ErrorRates(spark, f"{tmp_path}/out").read(), "failure_rate"
    ) == [(1.0,)]


def test_query_does_not_overwrite_existing_output(spark, tables, tmp_path):
    args = [
        "query",
        "landing.account_fanout",
        "--tables",
        tables,
        f"--output={tmp_path}/out",
    ]
    cli.main(args)
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()
    with pytest.raises(Exception, match="already exists"):
        cli.main(args)
