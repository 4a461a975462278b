import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from stationflow.cluster import CHECKPOINT_DIR_CONF, session_builder
from stationflow.jobs.workspace import Workspace
from tests import made_up
from tests.expected import ExpectedResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("stationflow-tests")
        # Retry failed tasks, as a cluster would.
        .master("local[6,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.ui.showConsoleProgress", "false")
        # Neither UTC nor the network's time zone, with its own DST: results must not depend on it.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(CHECKPOINT_DIR_CONF, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def background():
    """Thread pool to run a module's queries concurrently, as planning dominates on small data."""
    pool = ThreadPoolExecutor(4)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_expected(sample_dir):
    return ExpectedResults(sample_dir)


@pytest.fixture(scope="session")
def town_dir(spark, tmp_path_factory):
    """Synthetic tables for a small network with strong daily seasonality and edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("town"), made_up.make_town_tables()
    )


@pytest.fixture(scope="session")
def town_expected(town_dir):
    return ExpectedResults(town_dir)


@pytest.fixture(scope="session")
def error_limit(town_expected):
    """Validation RMSE limit per target, midway between constant and historical-mean baselines."""
    return dict(
        town_expected.query(
            """SELECT target, (any_value(rmse) + sqrt(avg(pow(demand - mean_demand, 2)))) / 2
            FROM complete_grid JOIN naive_forecast USING (target)
            JOIN (FROM prepare_training_data WHERE split = 'train') USING (target)
            WHERE complete_grid.split = 'val' GROUP BY target"""
        ).fetchall()
    )
