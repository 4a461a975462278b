"""Build feature tables, serving baselines, the encoder and tiers from stored demand and weather."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exists, isnull, lit, when

from stationflow.cluster import map_concurrently, materialize
from stationflow.jobs.workspace import Workspace
from stationflow.models import bundle
from stationflow.operators import encoding, sampling
from stationflow.operators.features import feature_rows, in_own_period, model_matrix
from stationflow.operators.panel import Panel, station_totals
from stationflow.operators.profiles import serving_baselines
from stationflow.schemas import FEATURES, COORDINATES, ROW_KEY
from stationflow.settings import SPLITS, TARGETS, TRAIN, validate_choices

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Thinning:
    """Station and row sampling for development runs. Keeps all data by default."""

    stations: int | None = None
    fraction: float | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.stations is not None:
            df = sampling.filter_stations(df, sampling.pick_stations(df, self.stations))
        if self.fraction is not None:
            df = sampling.sample_rows(df, ROW_KEY, fraction=self.fraction)
        return df


NO_SAMPLING = Thinning()


def build_feature_tables(
    workspace: Workspace,
    targets: Sequence[str] = TARGETS,
    splits: Sequence[str] = SPLITS,
    force: bool = False,
) -> None:
    """Write only the requested feature tables, skipping existing ones unless ``force`` is set."""
    requested = list(
        product(
            validate_choices("target", targets, TARGETS),
            validate_choices("split", splits, SPLITS),
        )
    )
    pending = requested if force else workspace.features.missing(requested)
    if not pending:
        return
    source_partitions = {*pending, *((target, TRAIN) for target, _ in pending)}
    panel = Panel.from_demand(workspace.demand.read(sorted(source_partitions)))
    weather_df = workspace.weather.read(sorted({(split,) for _, split in pending}))
    features_df = feature_rows(
        panel.only(*(split for _, split in pending)), panel, weather_df
    )
    is_pending = concat_ws("/", "target", "split").isin(
        ["/".join(pair) for pair in pending]
    )
    workspace.features.write(features_df.filter(is_pending), pending)


def build_serving_baselines(
    workspace: Workspace, targets: Sequence[str] = TARGETS, force: bool = False
) -> None:
    """Save the baseline lookup table for each target.

    Uses the sparse training table, which gives the same means as the dense one.
    """
    if pending := workspace.unfinished(bundle.BASELINES, targets, force):
        panel = Panel.from_demand(workspace.demand.read(product(pending, [TRAIN])))
        # A baseline can only be null if an input count is null, so validate the series instead.
        has_nulls = exists("counts", lambda count: count["value"].isNull())
        for coord_col in COORDINATES:
            has_nulls |= isnull(coord_col)
        if station := panel.series.filter(has_nulls).select("station_name").first():
            raise ValueError(
                f"station {station[0]!r} would get null coordinates or baselines"
            )
        workspace.save(bundle.BASELINES, serving_baselines(panel), pending)


def load_features(
    workspace: Workspace,
    targets: Sequence[str] = TARGETS,
    sampling_config: Thinning = NO_SAMPLING,
) -> DataFrame:
    """Load the stored feature tables, including rows outside their split's period."""
    return sampling_config.apply(workspace.features.read(product(targets, SPLITS)))


def load_feature_matrix(
    workspace: Workspace,
    targets: Sequence[str] = TARGETS,
    sampling_config: Thinning = NO_SAMPLING,
) -> DataFrame:
    """Load the feature rows within their split's period and apply the saved station encodings."""
    features_df = load_features(workspace, targets, sampling_config).filter(
        in_own_period()
    )
    return model_matrix(features_df, workspace.load(bundle.ENCODER, targets))


def fit_station_tables(
    workspace: Workspace,
    totals_df: DataFrame,
    targets: Sequence[str] = TARGETS,
    force: bool = False,
) -> None:
    """Fit and save the encoder and tiers, skipping existing ones unless ``force`` is set."""
    fitters = {bundle.ENCODER: encoding.fit_encoder, bundle.TIERS: encoding.fit_tiers}

    def fit_and_save(artifact: bundle.Artifact) -> None:
        if pending := workspace.unfinished(artifact, targets, force):
            workspace.save(artifact, fitters[artifact](totals_df), pending)

    map_concurrently(workspace.spark, fit_and_save, fitters)


def prepare_training_data(
    workspace: Workspace,
    targets: Sequence[str] = TARGETS,
    force: bool = False,
    sampling_config: Thinning = NO_SAMPLING,
) -> None:
    """Save the encoder, tiers and data summary using a single scan of the feature tables."""
    features_df = load_features(workspace, targets, sampling_config)
    counts_df = materialize(
        station_totals(features_df, in_own_period().alias("inside"))
    )
    totals_df = counts_df.filter("inside").drop("inside")
    fit_station_tables(workspace, totals_df, targets, force)

    n_outside_expr = F.sum(when(col("inside"), 0).otherwise(col("n_rows")))
    if n_outside := counts_df.agg(n_outside_expr).first()[0]:
        log.warning(
            "left out %d feature rows that lie outside their split's period", n_outside
        )
    dropped_counts_df = counts_df.groupBy("target", "split").agg(
        n_outside_expr.alias("n_outside_period")
    )
    summary_df = (
        encoding.data_summary(totals_df, workspace.load(bundle.TIERS, targets))
        .join(dropped_counts_df, ["target", "split"])
        .withColumn("features", lit(list(FEATURES)))
    )
    workspace.save(bundle.DATA_SUMMARY, summary_df, targets)
