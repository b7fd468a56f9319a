from __future__ import annotations

import os
from pathlib import Path

import pytest

from eventweir.session import build_session
from eventweir.sources.store import TableStore
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so the tests run in UTC+05:45.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        # Without its native library, Hadoop spawns a process for every file it writes.
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.log.level": "OFF",
    }
    return build_session("local[6]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the sibling sample folder with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    folder = Path(os.environ["TEST_DATA_DIR"], "sf0.001").resolve().with_name("odd")
    return str(folder) if folder.is_dir() else pytest.skip(f"{folder} does not exist")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
