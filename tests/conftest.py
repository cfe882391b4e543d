import pytest

from tests import odd_marketplace
from tests.support import data_dir, start_session, write_inputs
from waybill.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the input directories for realistic sample data, handwritten edge cases, and empty tables."""
    return {
        "sample": data_dir("sf0.01"),
        "odd": write_inputs(tmp_path_factory.mktemp("odd"), **odd_marketplace.TABLES),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }
