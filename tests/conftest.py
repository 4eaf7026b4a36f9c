import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import small_shop
from tests.support import LARGE_DATA_CONF, settings, write_data_folder
from tillhouse.sources.shop import ParquetShopSource
from tillhouse.sources.warehouse import Warehouse

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone with daylight saving time to expose time-zone-dependent behavior.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The suite runs thousands of tiny jobs, dominated by page allocation, codegen and call-site capture.
    "spark.driver.memory": "3g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]").config(map=SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_shop(spark, tmp_path):
    """Return a factory that writes the `small_shop` dataset to a new directory, with optional table overrides."""
    shop_ids = count()

    def create_source(**overrides) -> ParquetShopSource:
        tables = {
            f"src_{name}": rows
            for name, rows in (small_shop.TABLES | overrides).items()
        }
        return ParquetShopSource(
            spark, write_data_folder(tmp_path / f"shop{next(shop_ids)}", **tables)
        )

    return create_source


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
