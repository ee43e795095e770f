import os
import uuid

import pytest

from tallyweir.operators.lookup import BROADCAST_BYTES_SETTING
from tallyweir.operators.skew import HOT_ROWS_SETTING
from tallyweir.session import build_session, settings
from tests import odd_data
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def large_table_plans(spark):
    """Force large-table query plans on small inputs by disabling broadcasts and lowering the hot-key threshold."""
    conf_overrides = {
        BROADCAST_BYTES_SETTING: "0",
        HOT_ROWS_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.make_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = {
        **dict.fromkeys(odd_data.make_tables(), ()),
        "model_vocab": odd_data.model_vocab(),
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
