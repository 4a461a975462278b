"""Every query with a DuckDB reference statement must return exactly the same rows as that statement."""

from itertools import product

import pyarrow as pa
import pytest

from stationflow.cli import QUERIES
from stationflow.plans import sql
from tests import made_up
from tests.expected import ExpectedResults
from tests.made_up import HUB, make_trip

# Training periods short enough to trigger baseline fallbacks, plus a target with no training data.
SHORT_HISTORIES = {
    "nine days": [
        make_trip("2024-06-04 08:00", HUB, " Hub"),
        make_trip("2024-06-13 09:00", " Hub"),
    ],
    "thirty hours": [
        make_trip("2024-06-04 08:00"),
        *[make_trip("2024-06-05 14:00", " Hub")] * 3,
    ],
    "one slot": [
        make_trip("2024-06-04 08:00"),
        *[make_trip("2024-06-04 08:00", " Hub")] * 2,
    ],
    "no arrivals": [make_trip("2024-12-31 23:58")],
}
LATER_TRIPS = [
    make_trip("2025-05-06 08:00", HUB, "new"),
    make_trip("2025-05-06 11:00"),
    make_trip("2025-10-01 00:00"),
]

CASES = [
    *product(["town"], sorted(QUERIES.keys() & sql.list_statements())),
    *product(
        SHORT_HISTORIES, ["model_matrix", "build_serving_baselines", "target_drift"]
    ),
    *product(
        ["sample"],
        ["ingest_demand", "impute_forecast", "extreme_zones", "rebalancing_plan"],
    ),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, town_dir, sample_dir):
    town_tables = made_up.make_town_tables()
    return {"town": town_dir, "sample": sample_dir} | {
        name: made_up.write_tables(
            tmp_path_factory.mktemp("short"),
            town_tables | {"trips": rows + LATER_TRIPS},
        )
        for name, rows in SHORT_HISTORIES.items()
    }


@pytest.fixture(scope="module")
def expected(folders):
    return {dataset: ExpectedResults(data_dir) for dataset, data_dir in folders.items()}


@pytest.mark.parametrize("wrong", [[1.0, 2.001], [1.0, None], [1.0], [1, 2]])
def test_assert_same_detects_mismatches(town_expected, wrong):
    statement = "SELECT unnest([2, 1])::DOUBLE AS x"
    town_expected.assert_same(pa.table({"x": [1.0, 2.0]}), statement)
    with pytest.raises(AssertionError):
        town_expected.assert_same(pa.table({"x": wrong}), statement)
