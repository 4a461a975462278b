"""Tests for model versions, the production alias, and their use in evaluation and serving."""

import pyarrow.compute as pc
import pytest

from stationflow.jobs import training
from stationflow.models import bundle, trees
from stationflow.plans import accuracy, predictions
from stationflow.settings import TARGETS
from stationflow.sources.inputs import Inputs
from stationflow.sources.tables import NotStoredError
from tests import made_up
from tests.expected import ExpectedResults
from tests.helpers import sorted_rows


def test_reregistering_earlier_model_restores_it_to_production(spark, workspace):
    for model_id in (1, 2, 1):
        models_df = made_up.table(
            spark, "saved_models", [made_up.make_saved_model(model_id, "arrival")]
        )
        training.import_saved_models(workspace, models_df)
        training.register_run(workspace, ["arrival"])
    versions_df = workspace.registry.versions("arrival").select(
        "version", "model_id", "alias"
    )
    assert sorted_rows(versions_df) == [(1, 1, "production"), (2, 2, None)]
    assert workspace.load(bundle.REGISTRATION, ["arrival"]).first()[2:] == (
        1,
        "production",
    )
    with pytest.raises(NotStoredError, match="no version 3"):
        workspace.registry.promote("arrival", 3)


def test_predictions_follow_alias_through_rollback_and_restore(
    spark, tmp_path, town_dir, town_expected
):
    tables = made_up.make_town_tables()
    earlier_models = [
        model for model in tables["saved_models"] if model["model_id"] < 4
    ]
    rollback_expected = ExpectedResults(
        made_up.write_tables(tmp_path, tables | {"saved_models": earlier_models})
    )
    responses = predictions.serve_by_alias(spark, town_dir).toArrow()
    for phase, expected, version in (
        ("rolled_back", rollback_expected, 2),
        ("restored", town_expected, 3),
    ):
        expected.assert_same(
            responses.filter(pc.field("phase") == phase).drop("phase"),
            f"""SELECT request_id, status,
                if(departure_prediction IS NULL, NULL, {version}) AS departure_version,
                if(arrival_prediction IS NULL, NULL, {version - 1}) AS arrival_version,
                departure_prediction, arrival_prediction
            FROM predict_requests""",
        )
