import os
from functools import partial

import pytest

from skytally.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "skytally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate a cluster on small inputs: many tasks, small Arrow batches and shuffle joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def split_files_at(spark):
    """Yield a function that sets the input split size, in bytes, for Spark's file readers."""
    spark.conf.set("spark.sql.files.maxPartitionNum", 8)
    yield partial(spark.conf.set, "spark.sql.files.maxPartitionBytes")
    for name in ("maxPartitionNum", "maxPartitionBytes"):
        spark.conf.unset(f"spark.sql.files.{name}")


def sample_tables_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def typical() -> str:
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def larger() -> str:
    return sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward"])
def tables(request) -> str:
    """Return a table directory: shared samples, or edge cases with cluster-like physical plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)
