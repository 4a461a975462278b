"""Streaming results must be the same regardless of batching, ordering, failures or restarts."""

import random
from pathlib import Path

import pytest

from stationflow.operators import joins
from stationflow.plans.history import History
from stationflow.sources.journal import Journal
from stationflow.streaming import serving, trips
from stationflow.streaming.feeds import Feed
from tests import made_up
from tests.helpers import stopping


def simulate_arrivals(input_dir: Path, table_name: str):
    """Write half of a table's rows per iteration, shuffled to simulate out-of-order events."""
    rows = made_up.make_town_tables()[table_name]
    random.Random(3).shuffle(rows)
    for batch_id in range(2):
        yield made_up.write_file(
            input_dir / f"{batch_id}.parquet", table_name, rows[batch_id::2]
        )


def delete_last_commit(output_dir: str) -> None:
    """Clear the checkpoint commit log to simulate a crash between a batch's write and commit."""
    for path in Path(output_dir, "_progress", "commits").iterdir():
        path.unlink()


def assert_final(actual_df, expected, table_name):
    sql = f"SELECT * FROM {table_name}"
    expected.assert_same(actual_df.select(*expected.query(sql).columns).toArrow(), sql)


@pytest.mark.parametrize(
    ("name", "source", "job", "output"),
    [
        ("stream_demand_counts", "trips", trips.track_demand, trips.demand_counts),
        (
            "stream_weekly_profile",
            "trips",
            trips.track_weekly_profile,
            trips.weekly_sums,
        ),
        (
            "stream_daily_station_risk",
            "trips",
            trips.track_daily_risk,
            trips.daily_risk,
        ),
        (
            "stream_latest_forecast",
            "weather_forecasts",
            serving.track_latest_forecast,
            serving.latest_forecast,
        ),
    ],
)
def test_upserts_recover_from_failures(
    spark, workspace, tmp_path, town_expected, name, source, job, output
):
    feed = Feed(spark, str(tmp_path / "in"))
    batches = simulate_arrivals(tmp_path / "in", source)
    next(batches)
    with stopping(Journal, "append"):
        job(workspace, feed).awaitTermination()
    job(workspace, feed).awaitTermination()
    delete_last_commit(output(workspace).folder)
    next(batches)
    job(workspace, feed).awaitTermination()
    is_profile = output is trips.weekly_sums
    actual_df = (
        trips.weekly_profile(workspace) if is_profile else output(workspace).read()
    )
    assert_final(actual_df, town_expected, name)


@pytest.mark.parametrize(
    ("job", "output", "partition"),
    [
        (trips.track_demand, trips.demand_counts, "week=2024-06-10"),
        (trips.track_daily_risk, trips.daily_risk, "week=2024-06-10"),
        (trips.track_weekly_profile, trips.weekly_sums, "dayofweek=2"),
    ],
)
def test_late_trip_rewrites_only_its_partition(
    spark, workspace, tmp_path, job, output, partition
):
    feed = Feed(spark, str(tmp_path / "in"))
    snapshots = []
    for batch_id, days in enumerate([range(1, 31), [12]]):
        trip_rows = [made_up.make_trip(f"2024-06-{day:02d} 10:00") for day in days]
        made_up.write_file(tmp_path / "in" / f"{batch_id}.parquet", "trips", trip_rows)
        job(workspace, feed).awaitTermination()
        snapshots.append(set(Path(output(workspace).folder).rglob("part-*.parquet")))
    assert {path.parent.name for path in snapshots[1] - snapshots[0]} == {partition}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_requests_are_scored_exactly_once_across_restart(
    spark, tmp_path, town_dir, town_expected, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    workspace = History.of_training(spark, town_dir).production_workspace()
    feed = Feed(spark, str(tmp_path))
    batches = simulate_arrivals(tmp_path, "prediction_requests")
    next(batches)
    serving.answer_continuously(workspace, feed).awaitTermination()
    delete_last_commit(f"{workspace.root}/live/answers")
    next(batches)
    (query := serving.answer_continuously(workspace, feed)).awaitTermination()
    query.explain()
    assert ("_salt" in capsys.readouterr().out) == (broadcast_bytes == 0)
    assert_final(
        serving.read_answers(workspace), town_expected, "stream_request_scoring"
    )
