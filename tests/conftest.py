import os
from pathlib import Path

import pytest

from patronage.session import local_session
from patronage.sources.tables import load_table
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, small_folder):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, Path(small_folder))
    return str(folder)


@pytest.fixture(scope="session", params=["medium_folder", "odd_folder"])
def folder(request):
    """Parametrize a test over the realistic and edge-case data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_ledger(spark, odd_folder):
    return load_table(spark, odd_folder, "customer_transactions")


@pytest.fixture
def out(tmp_path):
    """Return a temporary path for a job's output."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_huge(monkeypatch, spark):
    """Force the large-table code paths on small inputs: salted joins, partitioned sorts and no broadcasts."""
    monkeypatch.setattr("patronage.support.joins.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("patronage.support.joins.MIN_HOT_ROWS", 1)
    monkeypatch.setattr("patronage.operators.ranking.MAX_ROWS_PER_SORT", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
