from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rallylog.operators.segments import SEGMENT_ROWS_SETTING
from tests import messy
from tests.support import SHORT_SEGMENT_ROWS, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Hundreds of distinct query plans would otherwise fill the JVM code cache.
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    """Write a small dataset with far more data quality issues than real logs."""
    folder = tmp_path_factory.mktemp("messy")
    messy.write_data_folder(folder, seed=1)
    return str(folder)


@pytest.fixture(params=["sf0.01", "messy"])
def data(request, data_root, messy_data) -> str:
    """Parametrize a test over the realistic and messy data folders."""
    return messy_data if request.param == "messy" else str(data_root / request.param)


@pytest.fixture
def short_segments(spark):
    """Lower the segment size so that a small input's longer sequences are split across tasks."""
    with setting(spark, SEGMENT_ROWS_SETTING, SHORT_SEGMENT_ROWS):
        yield
