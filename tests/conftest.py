"""Shared fixtures: a session-scoped SparkSession and a synthetic edge-case shop dataset."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfrank.session import build_session
from shelfrank.sources.shop import ShopSource
from tests.shops import write_edge_case_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # Large memory pages and the JVM's optimising compiler only add overhead for tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task; the fault-tolerance tests rely on this.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> ShopSource:
    data_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_shop(data_dir)
    return ShopSource(spark, str(data_dir))
