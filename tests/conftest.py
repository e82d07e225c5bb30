import os
from pathlib import Path

import pytest

from airtally.schemas import INPUT_TABLES
from airtally.session import build_session
from tests.awkward import EdgeCaseTableGenerator
from tests.rows import append_input_files
from tests.support import CLUSTER_PLAN_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large, half-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sample tables, with one subfolder per scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    generator = EdgeCaseTableGenerator(seed=1)
    tables = {name: generator.build(name) for name in INPUT_TABLES}
    return append_input_files(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture
def cluster_plans(spark):
    with settings(spark, CLUSTER_PLAN_CONF):
        yield
