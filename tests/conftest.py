import os
import threading
from pathlib import Path

import pytest

from shelfmark.distributed import sizes
from shelfmark.plans.site import Site
from shelfmark.queries.context import SETTINGS
from shelfmark.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler isn't worth its overhead on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # One test simulates executor loss far more often than it occurs on a real cluster.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table_folders(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the dataset folders that every query is tested against."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(spark, tmp_path / "site", SETTINGS)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure, monkeypatch):
    """Keep tiny inputs spread over all shuffle partitions to simulate large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sizes, "SMALL_TABLE_BYTES", -1)


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by unregistering all shuffle output once a second, up to 12 times."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    host = spark_env.blockManager().blockManagerId().host()

    def drop_shuffle_outputs() -> None:
        for _ in range(12):
            if not stop_event.wait(1):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
