"""Shared fixtures for Spark sessions and source tables."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillhouse.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tillhouse.quality.checks import KnownNames
from tillhouse.session import build_local_session
from tillhouse.sources.ranged import ROWS_PER_RANGE_CONF

# These settings force a few hundred rows through the code paths for tables too large to broadcast.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "20",
    ROWS_PER_RANGE_CONF: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_local_session(8, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session that treats every table as large and every frequent key as a hot key."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def scales() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(scales) -> str:
    return str(scales / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def known(spark, empty_dir) -> KnownNames:
    """Load the synthetic city and product reference data."""
    return KnownNames.read(spark, empty_dir)


@pytest.fixture
def stop_at() -> Callable[[object, str], AbstractContextManager]:
    """Inject a failure: ``with stop_at(target, name)`` patches that function to raise and expects the job to fail."""

    @contextmanager
    def inject_failure(target: object, name: str) -> Iterator[None]:
        with patch.object(target, name, side_effect=OSError("stopped")), pytest.raises(
            Exception, match="stopped"
        ):
            yield

    return inject_failure
