from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallymill.plans.snapshot import Snapshot
from tallymill.session import build_session
from tests.support import CLUSTER_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Allow two attempts per task to mimic task retries on a cluster.
    local_conf = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_scale(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths used for large ones."""
    with settings(spark, CLUSTER_SCALE_CONF):
        yield


@pytest.fixture(params=[{}, CLUSTER_SCALE_CONF], ids=["small", "cluster"])
def any_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default thresholds and with the ``cluster_scale`` thresholds."""
    with settings(spark, request.param):
        yield


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> list[Snapshot]:
    """Track the snapshots created during the test."""
    snapshots, original_init = [], Snapshot.__init__

    def tracking_init(snapshot: Snapshot, *args: object, **metrics: str) -> None:
        original_init(snapshot, *args, **metrics)
        snapshots.append(snapshot)

    monkeypatch.setattr(Snapshot, "__init__", tracking_init)
    return snapshots
