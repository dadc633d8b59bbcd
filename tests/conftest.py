import os
from pathlib import Path

import pytest

import haulkpi
from haulkpi.operators.silver import SMALL_LOG_SETTING
from haulkpi.session import session_builder
from haulkpi.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST and a half-hour offset to expose time zone bugs.

    The small-log threshold is zero, so every raw log uses the query plan for large logs.
    """
    session = (
        session_builder("haulkpi-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .config(SMALL_LOG_SETTING, "0")
        .config("spark.executorEnv.PYTHONPATH", str(Path(haulkpi.__file__).parents[1]))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
