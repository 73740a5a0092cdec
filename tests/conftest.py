"""Shared fixtures for the local Spark session and test data directories."""

import pytest
from hypothesis import Phase
from hypothesis import settings as property_settings

from sirenlog.session import start_session
from tests.compare import sample_data_dir
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_data_dir

# Each example runs a Spark job over many rows, so use a few deterministic examples and skip shrinking.
property_settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
property_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a time zone other than UTC or Chile's, since results must not depend on it.

    Failed tasks are retried once, as on a cluster. Test tables are tiny, so task startup and file
    creation dominate the runtime; the session therefore uses few partitions and no checksum files.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return start_session("tests", settings)


@pytest.fixture(scope="session")
def supplied_dir():
    """Return the directory of the medium-scale sample dataset."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a directory of small edge-case tables with nulls, duplicates and ties."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a directory of empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["supplied_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
