import os
from pathlib import Path

import pytest

from stockwright.session import build_session
from tests.awkward_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose time-zone-dependent behaviour.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
            # Reduce the fixed overhead of the suite's many small queries and files.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to the sample dataset: three years of data for a few dozen categories."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture(scope="session", params=["sample_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
