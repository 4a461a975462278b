"""End-to-end tests for the daily CLI workflow, using models imported from an earlier run."""

import pytest

from stationflow.cli import main
from stationflow.jobs.deliveries import get_demand_table
from stationflow.jobs.workspace import Workspace
from stationflow.models import bundle
from stationflow.operators.requests import PREDICTIONS
from stationflow.schemas import fields
from tests import made_up
from tests.helpers import run_command, file_mtimes, read_json_lines, sorted_rows


@pytest.fixture(scope="module")
def serving(spark, tmp_path_factory, town_dir):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("serving")))
    run_command(workspace, "ingest-demand", "--trips", f"{town_dir}/trips.parquet")
    run_command(workspace, "ingest-weather", "--inputs", town_dir)
    run_command(workspace, "build-features")
    run_command(workspace, "build-baselines")
    run_command(workspace, "rebuild", "--only", "data")
    run_command(workspace, "adopt-models", "--inputs", town_dir)
    return workspace


def test_individual_commands_produce_expected_predictions(
    spark, serving, town_dir, town_expected
):
    run_command(serving, "predict", "--inputs", town_dir)
    schema = f"request_id bigint, status string, {fields(PREDICTIONS)}"
    responses_df = spark.read.json(
        f"{serving.root}/runs/default/exports/answers", schema
    )
    town_expected.assert_same(
        responses_df.toArrow().select(range(4)), "SELECT * FROM predict_requests"
    )


def test_invalid_scenarios_are_quarantined(serving, town_dir):
    run_command(serving, "plan-scenarios", "--inputs", town_dir)
    rejected = read_json_lines(f"{serving.root}/runs/default/exports/refused_scenarios")
    reasons = {row["scenario_id"]: row["reject_reason"] for row in rejected}
    assert reasons == {4: "bad_dayofweek", 5: "bad_month", 6: "bad_weather"}


def test_repair_defaults_to_dry_run(serving, tmp_path, capsys):
    mtimes_before = file_mtimes(serving.root)
    run_command(serving, "repair")
    assert "rows_before" in capsys.readouterr().out
    run_command(serving, "repair", "--into", str(tmp_path))
    assert file_mtimes(serving.root) == mtimes_before and file_mtimes(tmp_path)


def test_dev_run_samples_same_stations_in_all_splits(spark, serving):
    dev_workspace = Workspace(spark, serving.root, "trial")
    run_command(
        dev_workspace,
        "rebuild",
        "--only",
        "data",
        "--targets",
        "arrival",
        "--sample-stations",
        "2",
    )
    station_counts = sorted_rows(
        dev_workspace.load(bundle.DATA_SUMMARY, ["arrival"]).select("n_stations")
    )
    assert station_counts[-1] == (2,)


def test_archive_ingestion_and_delivery_merge_produce_same_demand(workspace, tmp_path):
    trip = made_up.make_trip("2024-06-01 10:00")
    record = ",".join(
        str(value) for name, value in trip.items() if name != "delivered_on"
    )
    archive = made_up.make_archive(
        1, [("a.csv", f"{made_up.TRIP_HEADER}\n{record}"), ("b.csv", "X")]
    )
    input_dir = made_up.write_tables(
        tmp_path, {"trips": [trip], "trip_archives": [archive]}
    )
    run_command(workspace, "ingest-archives", "--inputs", input_dir)
    run_command(workspace, "merge-deliveries", "--inputs", input_dir)
    demand_df = workspace.demand.read()
    assert (
        sorted_rows(demand_df)
        == sorted_rows(get_demand_table(workspace).read().select(demand_df.columns))
        != []
    )
    (rejected,) = read_json_lines(
        f"{workspace.root}/runs/default/exports/refused_files"
    )
    assert rejected["member"] == "b.csv"


def test_stream_and_query_commands_write_results(spark, workspace, tmp_path, town_dir):
    responses = made_up.make_town_tables()["weather_forecasts"]
    made_up.write_file(tmp_path / "in" / "0.parquet", "weather_forecasts", responses)
    run_command(
        workspace, "stream", "unusable-forecasts", "--folder", str(tmp_path / "in")
    )
    main(
        [
            "query",
            "forecast_gap_audit",
            "--inputs",
            town_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    quarantined_df = spark.read.parquet(f"{workspace.root}/live/unusable_forecasts")
    fallback_df = spark.read.parquet(str(tmp_path / "out")).filter("fallback_used")
    assert (
        sorted_rows(quarantined_df.select("forecast_id"))
        == sorted_rows(fallback_df.select("forecast_id"))
        != []
    )
