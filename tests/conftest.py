import os

import pytest

from starmart.session import get_session
from starmart.sources.files import Folder
from starmart.sources.warehouse import Warehouse
from tests import samples
from tests.support import large_table_plans, write_inputs

SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Limit Spark UI overhead: the suite runs thousands of small queries whose plans are never viewed there.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def make_inputs(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables, defaulting to the sample accounts and merchants."""

    def create_inputs(**tables):
        default_tables = {"accounts": samples.ACCOUNTS, "merchants": samples.MERCHANTS}
        return write_inputs(
            spark, tmp_path_factory.mktemp("inputs"), **(default_tables | tables)
        )

    return create_inputs


@pytest.fixture(scope="session")
def edge_inputs(make_inputs):
    return make_inputs(txn_feed=samples.EDGE_FEED)


@pytest.fixture(scope="session")
def odd_inputs(make_inputs):
    return make_inputs(**samples.generate_edge_case_tables())


@pytest.fixture(scope="session")
def odd_dir(odd_inputs):
    return odd_inputs.folder


@pytest.fixture(scope="session")
def empty_dir(make_inputs):
    return make_inputs(accounts=[], merchants=[]).folder


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def at_scale(spark):
    with large_table_plans(spark):
        yield


@pytest.fixture
def stop_next_release(monkeypatch):
    """Return a callable that makes the next job fail after writing its data but before committing the release."""
    original_add_text = Folder.add_text

    def fail_once(*_):
        monkeypatch.setattr(Folder, "add_text", original_add_text)
        raise InterruptedError("stopped for the test")

    return lambda: monkeypatch.setattr(Folder, "add_text", fail_once)


@pytest.fixture(params=["small_dir", "medium_dir", "odd_dir"])
def any_dir(request):
    """Parametrize over the sample and edge-case datasets, forcing large-table query plans for the latter."""
    if request.param == "odd_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)
