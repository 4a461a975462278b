"""Intermediate datasets derived from the raw tables and shared across queries."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stationflow.cluster import materialize, run_concurrently
from stationflow.jobs import features as feature_jobs
from stationflow.jobs import ingest
from stationflow.jobs.training import import_saved_models
from stationflow.jobs.workspace import Workspace
from stationflow.models import bundle
from stationflow.models.scoring import Models, score
from stationflow.models.trees import load_models, get_production_models
from stationflow.operators import encoding, features, profiles
from stationflow.operators.panel import Panel
from stationflow.operators.trips import demand_events
from stationflow.operators.weather import quarter_hour_weather
from stationflow.settings import PERIODS, TRAIN, Period, periods_for_splits
from stationflow.sources.inputs import Inputs


class History:
    """Trip and weather data for the given periods. Trips are scanned once, on first use."""

    def __init__(
        self, spark: SparkSession, data_dir: str, periods: Sequence[Period] = PERIODS
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.periods = periods

    @classmethod
    def of_training(
        cls, spark: SparkSession, data_dir: str, *holdout_splits: str
    ) -> "History":
        """Create a ``History`` limited to the train split and the given holdout splits."""
        return cls(spark, data_dir, periods_for_splits([TRAIN, *holdout_splits]))

    @cached_property
    def panel(self) -> Panel:
        return Panel.from_demand(demand_events(self.inputs.trips(), self.periods))

    @cached_property
    def models(self) -> Models:
        """The production model for each target."""
        return load_models(get_production_models(self.inputs.saved_models()), "target")

    def _panel_and_weather(self, *splits: str) -> tuple[Panel, DataFrame]:
        """Build the panel and weather concurrently for the given splits (all by default)."""
        periods = [
            period for period in self.periods if period.split in splits or not splits
        ]
        return run_concurrently(
            self.spark,
            lambda: self.panel.only(*[period.split for period in periods]),
            lambda: materialize(
                quarter_hour_weather(self.inputs.weather_archive(), periods)
            ),
        )

    def features(self) -> DataFrame:
        panel, weather = self._panel_and_weather()
        return features.feature_rows(panel, self.panel, weather)

    def matrix(self, *splits: str, tiers: bool = False) -> DataFrame:
        """Build the full 17-feature matrix for the given splits (all by default)."""
        panel, weather = self._panel_and_weather(*splits)
        if tiers:
            fitted_tiers = encoding.fit_tiers(self.panel.totals())
            panel = panel.with_station_columns(
                lambda df: encoding.assign_tiers(df, fitted_tiers)
            )
        return features.matrix_rows(panel, self.panel, weather)

    def scores(self, *splits: str, tiers: bool = False) -> DataFrame:
        """Score ``matrix`` with the production models."""
        return score(*self.with_models(lambda: self.matrix(*splits, tiers=tiers)))

    def with_models(
        self, build_df: Callable[[], DataFrame]
    ) -> tuple[DataFrame, Models]:
        """Run ``build_df`` and load the production models concurrently."""
        return run_concurrently(self.spark, build_df, lambda: self.models)

    def serving(self) -> DataFrame:
        """Return the serving baselines with station encodings."""
        return profiles.serving_baselines(self.panel, encoding.encoding_columns())

    def store_lookups(self, workspace: Workspace) -> None:
        """Save the encoder and serving baselines to the workspace's bundles."""
        panel = self.panel
        run_concurrently(
            self.spark,
            lambda: workspace.save(
                bundle.ENCODER, encoding.fit_encoder(panel.totals())
            ),
            lambda: workspace.save(bundle.BASELINES, profiles.serving_baselines(panel)),
        )

    def production_workspace(self) -> Workspace:
        """Create a scratch workspace ready for inference with the production models."""
        workspace = Workspace.scratch(self.spark)
        run_concurrently(
            self.spark,
            lambda: self.store_lookups(workspace),
            lambda: import_saved_models(workspace, self.inputs.saved_models()),
        )
        return workspace

    def audited(self, *splits: str, tiers: bool = False) -> tuple[Workspace, DataFrame]:
        """Return a scratch workspace with production models and an encoder, plus encoded rows.

        If ``tiers`` is set, also save the demand tiers and add them to the rows.
        """
        workspace = Workspace.scratch(self.spark)
        (panel, weather), _ = run_concurrently(
            self.spark,
            lambda: self._panel_and_weather(*splits),
            lambda: import_saved_models(workspace, self.inputs.saved_models()),
        )
        if tiers:
            feature_jobs.fit_station_tables(workspace, self.panel.totals())
            fitted_tiers = workspace.load(bundle.TIERS)
            panel = panel.with_station_columns(
                lambda df: encoding.assign_tiers(df, fitted_tiers)
            )
        else:
            workspace.save(bundle.ENCODER, encoding.fit_encoder(self.panel.totals()))
        encoder = workspace.load(bundle.ENCODER)
        panel = panel.with_station_columns(lambda df: encoding.encode(df, encoder))
        return workspace, features.feature_rows(panel, self.panel, weather)


def feature_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace populated with demand, weather and feature tables."""
    workspace = Workspace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    ingest.ingest_all(workspace, inputs.trips(), inputs.weather_archive())
    feature_jobs.build_feature_tables(workspace)
    return workspace
