import os
from pathlib import Path

import pytest

from lyrictide.jobs.indexing import build_index
from lyrictide.plans.common import build_theme_vectors
from lyrictide.runtime import build_session
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.stores import IndexStore
from lyrictide.sources.tables import Tables
from tests import example
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the generated tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def example_dir(spark, tmp_path_factory):
    return example.write_as_tables(tmp_path_factory.mktemp("example"))


def _built_index(spark, tables_dir, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    build_index(IndexInputs.from_tables(Tables(spark, tables_dir)), index_dir)
    return index_dir


@pytest.fixture(scope="session")
def example_index_dir(spark, example_dir, tmp_path_factory):
    return _built_index(spark, example_dir, tmp_path_factory)


@pytest.fixture(scope="session")
def example_index(spark, example_index_dir):
    return IndexStore(spark, example_index_dir).load()


@pytest.fixture(scope="session")
def tiny_index_dir(spark, tiny_dir, tmp_path_factory):
    return _built_index(spark, tiny_dir, tmp_path_factory)


@pytest.fixture(scope="session")
def tiny_index(spark, tiny_index_dir):
    return IndexStore(spark, tiny_index_dir).load()


@pytest.fixture(scope="session")
def small_index_dir(spark, small_dir, tmp_path_factory):
    return _built_index(spark, small_dir, tmp_path_factory)


@pytest.fixture(scope="session")
def small_index(spark, small_index_dir):
    return IndexStore(spark, small_index_dir).load()


@pytest.fixture(scope="session")
def small_theme_vectors(spark, small_dir, small_index):
    return build_theme_vectors(Tables(spark, small_dir), small_index.vocabulary)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_placement(request, spark):
    """Run a test twice: with the default settings and with broadcasting disabled."""
    no_broadcast_conf = {
        "spark.lyrictide.broadcastRows": "0",
        "spark.lyrictide.broadcastBytes": "0",
        "spark.lyrictide.blockBytes": "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, no_broadcast_conf if request.param == "shuffled" else {}
    ):
        yield
