from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from siltworks.session import build_session
from tests.awkward_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # A time zone with daylight saving, in which 02:30 on 31 March 2024 does not exist.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "4",
        # Keep multiple tasks even for tiny inputs, so that no test relies on a single partition.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01", False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def medium_tables(generated_tables: str) -> str:
    return f"{generated_tables}/sf0.01"


@pytest.fixture(scope="session")
def tables(generated_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the smallest generated tables plus hand-written edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(f"{generated_tables}/sf0.001", str(tables_dir))
    return str(tables_dir)
