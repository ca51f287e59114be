import os
from pathlib import Path

import pytest

from fullyear.session import build_session, configured
from tests.building import LOW_THRESHOLDS
from tests.odd_tables import write_edge_case_tables


def get_test_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "2g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def beyond_limits(spark):
    with configured(spark, LOW_THRESHOLDS):
        yield


@pytest.fixture(params=["within_limits", "beyond_limits"])
def any_size(request):
    if request.param == "beyond_limits":
        request.getfixturevalue("beyond_limits")
