import pytest

from cartflow.runtime import default_settings
from cartflow.sources.warehouse import Warehouse
from tests import awkward, support


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run every query on sample and on empty tables",
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "thorough: repeats a check on further data; runs only with --thorough",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.start_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the shop's warehouse"))


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward.write_datasets(tmp_path_factory.mktemp("empty"), empty=True)
