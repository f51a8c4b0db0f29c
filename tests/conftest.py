import pytest

from clickledger.session import session_settings
from tests.odd_tables import write_edge_case_tables
from tests.support import NO_BROADCAST, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins so that tests exercise the shuffle joins used for large tables."""
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def data_path(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")
