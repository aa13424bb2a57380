import os

import duckdb
import pytest

from fairfold.operators import lookup, ordering, tiles
from fairfold.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Test inputs are tiny, so the JVM's optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_tables(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return an in-process DuckDB connection with one view per table."""
    connection = duckdb.connect()
    for file_name in os.listdir(data_dir):
        connection.read_parquet(os.path.join(data_dir, file_name)).create_view(
            file_name.removesuffix(".parquet")
        )
    return connection


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-input code paths on small inputs: sliced scans, salted joins and split tiles."""
    monkeypatch.setattr(ordering, "ONE_SLICE_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(tiles, "TILE_VISITORS", 40)
