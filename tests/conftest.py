import os
from pathlib import Path

import pytest

from tests.variations import emptied, roughened, stretched, write_variation
from tillmark import schemas
from tillmark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow two attempts per task so that tests can exercise retries.
    session = build_session("tillmark-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def rough_tables(data_root, tmp_path_factory):
    return write_variation(
        data_root / "sf0.001", tmp_path_factory.mktemp("rough"), roughened
    )


@pytest.fixture(scope="session")
def extreme_tables(data_root, tmp_path_factory):
    return write_variation(
        data_root / "sf0.01", tmp_path_factory.mktemp("extreme"), stretched
    )


@pytest.fixture(scope="session")
def empty_tables(data_root, tmp_path_factory):
    return write_variation(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty"), emptied
    )


@pytest.fixture(params=["sample_tables", "rough_tables"])
def filled_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_tables", "rough_tables", "empty_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic plans at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def table(spark):
    """Return a factory that builds an input table by name, filling omitted columns with null.

    Rows can be dicts, full-schema tuples, or tuples matching the space-separated ``columns``.
    """

    def build(name, rows, columns=None):
        records = [
            dict(zip(columns.split(), row, strict=True)) if columns else row
            for row in rows
        ]
        return spark.createDataFrame(records, schemas.TABLES[name])

    return build
