"""Tests for the staged rebuild and the model registry, mostly run through the CLI."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from stationflow.jobs import training
from stationflow.jobs.workspace import Workspace
from stationflow.models import bundle
from stationflow.settings import TARGETS
from stationflow.sources.journal import Journal
from tests import made_up
from tests.helpers import run_command, sorted_rows, stopping


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory, town_dir):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("rebuilt")), "spring")
    tuning_args = ("--effort", "quick", "--trials", "1", "--search-seconds", "0")
    run_command(workspace, "rebuild", "--inputs", town_dir, *tuning_args)
    return workspace


def test_best_candidate_is_evaluated_and_promoted_to_production(rebuilt, town_expected):
    baseline_rmse = dict(
        town_expected.query("SELECT target, rmse FROM naive_forecast").fetchall()
    )
    for target in TARGETS:
        naive, *fitted = (
            rebuilt.load(bundle.CANDIDATES, [target]).sort("ordinal").collect()
        )
        best = min(fitted, key=lambda row: row.val_rmse)
        assert [row.candidate for row in fitted] == [
            "l2",
            "poisson",
            "tweedie",
            "auto",
            "tuned",
        ]
        assert [row for row in fitted if row.selected or row.test_rmse] == [best]
        assert (
            naive.val_rmse == pytest.approx(baseline_rmse[target])
            and not naive.selected
        )
        assert rebuilt.registry.load(target).first().candidate == best.candidate


def test_exported_ranking_matches_exported_trajectories(spark, rebuilt, caplog):
    run_command(rebuilt, "rebalance", "--weekday", "4", "--top", "2")
    exports_dir = Path(rebuilt.root, "runs/spring/exports")
    (ranking_path,) = (exports_dir / "priorities").rglob("part-*.csv")
    with ranking_path.open(newline="", encoding="utf-8") as csv_file:
        ranking = [
            (row["station_name"], float(row["risk_score"]))
            for row in csv.DictReader(csv_file)
        ]
    trajectories = spark.read.parquet(str(exports_dir / "trajectories")).toPandas()
    peak_imbalance = (
        trajectories.cumulative.abs().groupby(trajectories.station_name).max()
    )
    assert ranking == sorted(
        peak_imbalance.items(), key=lambda item: (-item[1], item[0])
    )
    assert (
        "of 4 stations" in caplog.text
        and "  2. " in caplog.text
        and "  3. " not in caplog.text
    )


def test_interrupted_registration_preserves_production_version(spark, workspace):
    rows = [made_up.make_saved_model(model_id, "arrival") for model_id in (7, 3)]
    models_df = made_up.table(spark, "saved_models", rows)
    training.register_saved_models(workspace, models_df.where("model_id = 3"))
    with stopping(Journal, "append"):
        training.register_saved_models(workspace, models_df)
    assert workspace.registry.load("arrival").first().model_id == 3
    training.register_saved_models(workspace, models_df)
    versions_df = workspace.registry.versions("arrival").select(
        "version", "model_id", "alias"
    )
    assert sorted_rows(versions_df) == [(1, 3, None), (2, 7, "production")]
