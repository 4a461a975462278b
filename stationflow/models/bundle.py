"""Model bundles: one folder per target with all of a run's model artifacts and reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.cluster import create_local_df
from stationflow.models.scoring import Models
from stationflow.models.trees import load_models
from stationflow.operators.encoding import encode
from stationflow.operators.profiles import SERVING_VALUES
from stationflow.schemas import ENCODINGS, FEATURES, fields
from stationflow.sources.tables import NotStoredError, Table


@dataclass(frozen=True)
class Artifact:
    """A table in a bundle, stored under the folder of the stage that produces it."""

    path: str
    file_format: str
    columns: str

    @property
    def schema(self) -> str:
        return f"target string, {self.columns}"


_METRICS_SCHEMA = "n_rows bigint, " + fields(
    ("rmse", "mae", "r2", "bias", "poisson_deviance")
)
_ZONES_TYPE = f"""array<struct<position int, geo_zone string, n_rows bigint,
    {fields(("rmse", "mae", "bias"))}>>"""

BASELINES = Artifact(
    "serving/baselines",
    "parquet",
    f"station_name string, dayofweek int, slot_of_day int, {fields(SERVING_VALUES)}",
)
ENCODER = Artifact(
    "data/encoder",
    "parquet",
    f"station_name string, n_train bigint, {fields(ENCODINGS)}",
)
TIERS = Artifact(
    "data/tiers",
    "parquet",
    """station_name string, seen boolean, station_mean double, q1 double, q2 double,
    demand_tier string""",
)
DATA_SUMMARY = Artifact(
    "data/summary",
    "json",
    """split string, n_rows bigint, n_stations bigint, n_unseen_stations bigint, mean_demand double,
    n_features int, n_low bigint, n_medium bigint, n_high bigint, n_outside_period bigint,
    features array<string>""",
)
MODEL = Artifact(
    "train/model", "parquet", f"model_id bigint, candidate string, {schemas.MODEL}"
)
CANDIDATES = Artifact(
    "train/candidates",
    "json",
    """candidate string, ordinal int, n_val bigint, val_rmse double, val_mae double, val_r2 double,
    val_poisson_deviance double, selected boolean, test_rmse double, test_r2 double,
    settings struct<family string, n_rounds int, learning_rate double, max_depth int,
    min_leaf_rows int, row_fraction double, feature_fraction double, max_bins int,
    warm_start boolean, seed bigint>""",
)
ACCURACY = Artifact("train/accuracy", "json", f"split string, {_METRICS_SCHEMA}")
IMPORTANCE = Artifact(
    "explain/importance",
    "csv",
    "feature string, n_rows bigint, mean_abs_shap double, importance_rank int",
)
EXAMPLES = Artifact(
    "explain/examples",
    "json",
    f"""station_name string, time_15min timestamp_ntz, raw_score double, base_value double,
    {fields(FEATURES)}, {fields(f"phi_{name}" for name in FEATURES)}""",
)
FAIRNESS = Artifact(
    "fairness/report",
    "json",
    f"""{_METRICS_SCHEMA}, tier_ratio double, zone_ratio double, n_zones bigint, tier_flag boolean,
    zone_flag boolean, flags array<string>, tiers array<struct<demand_tier string, {_METRICS_SCHEMA}>>,
    worst_zones {_ZONES_TYPE}, best_zones {_ZONES_TYPE}""",
)
DRIFT = Artifact(
    "drift/summary",
    "json",
    """periods array<struct<split string, n_features int, n_drifted int, share_drifted double,
    target_drift boolean, prediction_drift boolean, concept_alert boolean, current_r2 double,
    current_rmse double, r2_drop double, alert_threshold double, tests array<struct<variable string,
    n_ref bigint, n_cur bigint, ks_stat double, p_value double, drift boolean>>>>""",
)
REGISTRATION = Artifact(
    "register/record", "json", "model_name string, version int, alias string"
)

INFERENCE_ARTIFACTS = (MODEL, ENCODER, BASELINES)


@dataclass(frozen=True)
class Bundle:
    spark: SparkSession
    folder: str

    def table(self, artifact: Artifact) -> Table:
        folder = f"{self.folder}/{artifact.path}"
        return Table(
            self.spark, folder, artifact.schema, file_format=artifact.file_format
        )

    def read(self, artifact: Artifact, optional: bool = False) -> DataFrame:
        """Read an artifact. If it is ``optional`` and missing, return an empty DataFrame."""
        table = self.table(artifact)
        if optional and not table.exists():
            return create_local_df(self.spark, [], artifact.schema)
        return table.read()


def read_all(
    bundles: Sequence[Bundle], artifact: Artifact, optional: bool = False
) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [bundle.read(artifact, optional) for bundle in bundles]
    )


@dataclass(frozen=True)
class Forecaster:
    """The encoded serving baselines and per-target models needed for inference.

    ``versions`` is populated for models loaded from the registry.
    """

    serving: DataFrame
    models: Models
    versions: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        model: DataFrame,
        encoder: DataFrame,
        baselines: DataFrame,
        versions: Mapping[str, int],
    ) -> "Forecaster":
        return cls(encode(baselines, encoder), load_models(model, "target"), versions)

    @classmethod
    def load(cls, bundles: Sequence[Bundle]) -> "Forecaster":
        """Load a forecaster directly from bundle folders. Report artifacts are not required."""
        for bundle in bundles:
            missing = [
                artifact.path
                for artifact in INFERENCE_ARTIFACTS
                if not bundle.table(artifact).exists()
            ]
            if missing:
                raise NotStoredError(
                    f"the bundle in {bundle.folder} lacks {', '.join(missing)}"
                )
        return cls.of(
            *(read_all(bundles, artifact) for artifact in INFERENCE_ARTIFACTS), {}
        )
