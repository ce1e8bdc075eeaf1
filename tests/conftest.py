from __future__ import annotations

import shutil

import pytest
from pyspark.sql import SparkSession

from starmart.plans.load import load_warehouse
from starmart.runtime import build_session
from starmart.sources.files import FileSource
from starmart.storage.store import TableStore
from starmart.warehouse.star_view import StarSettings
from tests import samples
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("shop"), samples.SHOP_TABLES)


@pytest.fixture(scope="session")
def shop(spark, shop_dir) -> FileSource:
    return FileSource(spark, shop_dir)


@pytest.fixture
def shop_with(spark, tmp_path_factory):
    """Return a factory that builds the sample shop source with the given tables overridden."""

    def make_source(**overrides) -> FileSource:
        data_dir = tmp_path_factory.mktemp("changed_shop")
        return FileSource(
            spark, write_extract(data_dir, samples.SHOP_TABLES | overrides)
        )

    return make_source


@pytest.fixture(scope="session")
def loaded_shop_dir(spark, shop, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("warehouse"))
    load_warehouse(
        shop, TableStore(spark, store_dir), StarSettings(samples.SHOP_DATE), strict=True
    )
    return store_dir


@pytest.fixture
def warehouse(spark, loaded_shop_dir, tmp_path) -> TableStore:
    """Return a per-test copy of the sample shop warehouse."""
    return TableStore(
        spark, str(shutil.copytree(loaded_shop_dir, tmp_path / "warehouse"))
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("awkward"), samples.awkward(seed=1))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> FileSource:
    return FileSource(spark, awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})
