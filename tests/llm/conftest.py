import pytest

from shelfline.llm.hash_arrays import MAX_BROADCAST_ENTRIES_SETTING
from shelfline.session import spark_settings


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


@pytest.fixture
def without_broadcast(spark):
    """Return a context manager factory that sets the broadcast limit well below a model's size."""
    return lambda: spark_settings(spark, {MAX_BROADCAST_ENTRIES_SETTING: "1500"})
