import os
from pathlib import Path

import pytest

from tallyray.runtime import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data():
    """Return a function that maps a scale factor such as ``sf0.01`` to its generated data directory."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and broadcast joins so that small tables are shuffled like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def pretend_cores(spark, monkeypatch):
    """Patch ``defaultParallelism`` so that the library plans for a given number of cores."""
    return lambda cores: monkeypatch.setattr(
        type(spark.sparkContext), "defaultParallelism", cores
    )
