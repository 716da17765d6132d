import os

import pytest
from pyspark.sql import DataFrameWriter

from stopwise.operators import blocks, components, joins, nearest, ordering
from stopwise.plans.boards import lookup
from stopwise.plans.history import loads
from stopwise.plans.network import links
from stopwise.session import build_session
from stopwise.sources import archives
from tests.support import small_feed
from tests.support.compare import get_physical_plan
from tests.support.folders import csv_to_history, merge_folders, write_data_folder
from tests.support.messy_feeds import write_messy_folder


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.001+messy1",
        help="Comma-separated folders under TEST_DATA_DIR. messyN is generated with seed N, and a+b merges two.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        data_sets = metafunc.config.getoption("data_sets").split(",")
        metafunc.parametrize("data_dir", data_sets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    # Use an unusual session time zone to catch results that depend on it.
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("local[3]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    def prepare_dataset(name: str) -> str:
        if name.startswith("messy"):
            return write_messy_folder(
                tmp_path_factory.mktemp(name), int(name.removeprefix("messy"))
            )
        return f"{os.environ['TEST_DATA_DIR']}/{name}"

    folders = [prepare_dataset(name) for name in request.param.split("+")]
    return (
        merge_folders(tmp_path_factory.mktemp("merged"), folders)
        if len(folders) > 1
        else folders[0]
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_folder(tmp_path_factory.mktemp("messy"), seed=0)


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path of a dataset large enough for model evaluation."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("small"),
        csv_to_history(small_feed.FILES, "demo", "20240101T000000Z"),
    )


@pytest.fixture
def tiny_groups(monkeypatch):
    """Lower the group size thresholds so that small inputs are split like large, skewed ones."""
    monkeypatch.setattr(ordering, "BLOCK_BITS", 1)
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    monkeypatch.setattr(links, "SECTION_CALLS", 3)
    monkeypatch.setattr(loads, "PAGE_BATCHES", 2)
    monkeypatch.setattr(nearest, "FAN_OUT", 3)
    monkeypatch.setattr(lookup, "PAGE_DEPARTURES", 3)
    monkeypatch.setattr(archives, "CHUNK_RECORDS", 5)


@pytest.fixture
def tiny_graphs(monkeypatch):
    """Lower the per-task edge limits so that graphs with a few dozen edges are split across tasks."""
    monkeypatch.setattr(blocks, "BLOCK_EDGES", 30)
    monkeypatch.setattr(components, "CHUNK_EDGES", 16)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
