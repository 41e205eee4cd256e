import os
from pathlib import Path

import pytest

from tallyhouse import build_session
from tests.support.awkward import make_edge_case_shop
from tests.support.shop import Shop


@pytest.fixture(scope="session")
def spark():
    # Deliberately not UTC: results must not depend on the session's time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyhouse tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    shop = make_edge_case_shop(tmp_path_factory.mktemp("awkward"))
    shop.deliver()
    return shop.folder


@pytest.fixture
def shop(tmp_path) -> Shop:
    return Shop(tmp_path)
