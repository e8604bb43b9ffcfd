import os
from pathlib import Path

import pytest

from shelfline.operators.hot_keys import MAX_GROUP_ROWS_SETTING
from shelfline.session import spark_settings, start_session
from tests.support import write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The optimizing JIT compiler costs more than it saves on thousands of short queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a zone with daylight saving time; results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/Chicago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def raw_folder(tmp_path_factory):
    """Return a factory that writes row lists to a raw table folder; omitted tables are empty."""
    return lambda **tables: write_raw_tables(tmp_path_factory.mktemp("raw"), tables)


@pytest.fixture
def hot_groups(spark):
    """Treat keys with more than three rows as hot keys."""
    with spark_settings(spark, {MAX_GROUP_ROWS_SETTING: "3"}):
        yield
