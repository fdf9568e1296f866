import os

import pytest

from tallyhouse.operators.skew import MIN_HOT_ROWS_SETTING
from tallyhouse.session import build_session, temporary_settings
from tallyhouse.sources.catalog import SCHEMAS
from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_tables

# Force small test tables through the large-scale code paths: disable automatic broadcast joins
# and split any hot key that holds more than an eighth of the rows.
LARGE_SCALE_SETTINGS = {
    MIN_HOT_ROWS_SETTING: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "ERROR",
        # Retain stages so that tests counting scanned rows can read their metrics afterwards.
        "spark.ui.retainedStages": "100000",
    }
    return build_session(local_cores=4, settings=settings)


@pytest.fixture
def at_scale(spark):
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request, spark):
    with temporary_settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "at_scale" else {}
    ):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_shop(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
