"""Queries on the dense panel and its derived features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from stationflow.jobs import features as jobs
from stationflow.jobs.ingest import ingest_demand
from stationflow.jobs.workspace import Workspace
from stationflow.models import bundle
from stationflow.operators import encoding, features, profiles, sampling
from stationflow.operators.distributions import quartiles
from stationflow.plans.history import History, feature_workspace
from stationflow.schemas import (
    BASELINES,
    ENCODINGS,
    FEATURE_COLUMNS,
    FEATURES,
    PANEL_KEY,
    COORDINATES,
    ROW_KEY,
    STATION_KEY,
)
from stationflow.settings import LATER_SPLITS
from stationflow.sources.inputs import Inputs

SAMPLE_STATIONS = 10
SAMPLE_ROWS = 50_000

_GRID_COLUMNS = (
    *PANEL_KEY,
    "demand",
    *COORDINATES,
    "dayofweek",
    "month",
    "slot_of_day",
)


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid of stations and 15-minute slots per split, zero-filling missing demand."""
    return History(spark, data_dir).panel.rows().select(*_GRID_COLUMNS)


def sample_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all panel rows for a seeded station sample and return per-station sampling counts."""
    panel = History(spark, data_dir).panel
    key_cols = list(STATION_KEY)
    sampled_stations = sampling.pick_stations(panel.series, SAMPLE_STATIONS)
    sample_df = panel.with_station_columns(
        lambda series: sampling.filter_stations(series, sampled_stations)
    ).rows()
    workspace = Workspace.scratch(spark)
    exported_df = workspace.export(
        "station_sample", sample_df.select(*_GRID_COLUMNS), "parquet"
    ).read()
    sample_counts = exported_df.groupBy(*key_cols).agg(
        lit(True).alias("picked"), count("*").alias("n_kept")
    )
    return (
        panel.totals()
        .groupBy(*key_cols)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("demand_sum").alias("total_demand"))
        .join(sample_counts, key_cols, "left")
        .fillna({"picked": False, "n_kept": 0})
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded, fixed-size uniform sample of training rows for each target."""
    train_df = (
        History.of_training(spark, data_dir)
        .panel.rows()
        .select(*ROW_KEY, "demand", "tick")
    )
    return sampling.sample_rows(
        train_df, [*STATION_KEY, "tick"], size=SAMPLE_ROWS
    ).drop("tick")


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate training demand into the sums and counts used to compute all baselines."""
    return profiles.profile_stats(History.of_training(spark, data_dir).panel)


def profile_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four historical averages for each validation and test row."""
    panel = History(spark, data_dir).panel
    return profiles.baseline_rows(panel.only(*LATER_SPLITS), panel).select(
        *PANEL_KEY, *BASELINES
    )


def profile_baselines_loo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four leave-one-out historical averages for each training row."""
    panel = History.of_training(spark, data_dir).panel
    return profiles.baseline_rows(panel, panel).select(*ROW_KEY, "demand", *BASELINES)


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, validation and test feature tables without target leakage."""
    return feature_workspace(spark, data_dir).features.read()


def build_serving_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline lookup table used for inference, keyed by station, weekday and slot."""
    workspace = Workspace.scratch(spark)
    ingest_demand(workspace, Inputs(spark, data_dir).trips())
    jobs.build_serving_baselines(workspace)
    return workspace.load(bundle.BASELINES)


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the station encoder and demand tiers, and summarise the tables they were fitted on."""
    workspace = feature_workspace(spark, data_dir)
    jobs.prepare_training_data(workspace)
    return workspace.load(bundle.DATA_SUMMARY).drop("n_outside_period", "features")


def station_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's frequency encoding and smoothed target encoding from training data."""
    totals = History(spark, data_dir).panel.totals()
    stations = totals.select(*STATION_KEY).distinct()
    return encoding.encode(
        stations, encoding.fit_encoder(totals), ["n_train", *ENCODINGS]
    )


def demand_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's demand tier, with its mean demand and the tercile thresholds."""
    totals = History(spark, data_dir).panel.totals()
    stations = totals.select(*STATION_KEY).distinct()
    station_tiers = encoding.assign_tiers(
        stations, encoding.fit_tiers(totals), encoding.TIER_COLUMNS
    )
    return station_tiers.filter(isnotnull("demand_tier"))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every panel row with its 17 model features, label and station tier."""
    return features.model_matrix(History(spark, data_dir).matrix(tiers=True))


def feature_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in each feature table."""
    features_df = History(spark, data_dir).features().select(*FEATURE_COLUMNS)
    return features.null_audit(features_df, ["target", "split"])


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's training quartiles, used as bin edges for local explanations."""
    bin_edges = quartiles(History.of_training(spark, data_dir).matrix(), FEATURES)
    return bin_edges.drop("split").withColumnRenamed("variable", "feature")
