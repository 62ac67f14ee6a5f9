"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from paywarden import build_session
from paywarden.operators.skew import CHUNK_ROWS_SETTING
from paywarden.schemas import TABLE_SCHEMAS
from paywarden.session import session_settings
from paywarden.sources.tables import table_path
from tests.awkward_tables import generate_edge_case_tables
from tests.support import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "paywarden-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Without Hadoop's native library, each checksum file and each checkpoint rename spawns a process.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["whole groups", "cut groups"])
def any_layout(request, spark):
    """Run a test with default settings, then simulate large data with chunked groups and auto-broadcast disabled."""
    large_data_conf = {
        CHUNK_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, large_data_conf if request.param == "cut groups" else {}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return _write_tables(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return _write_tables(
        spark, tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )


def _write_tables(spark, data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        table(spark, name, rows).repartition(3).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)
