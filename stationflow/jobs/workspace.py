"""Storage layout for job outputs.

landing/                    extracted source files, by year and archive
demand/ weather/ features/  tables shared by all runs, partitioned by target and split
registry/                   model versions, each with its lookup tables and metrics
runs/<run id>/<target>/     model bundle, with one directory per stage
runs/<run id>/exports/      predictions, plans and rejected rows
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationflow import schemas
from stationflow.cluster import map_concurrently, new_scratch_path
from stationflow.models.bundle import Artifact, Bundle, Forecaster, read_all
from stationflow.models.registry import Registry
from stationflow.settings import TARGETS, validate_choices
from stationflow.sources.tables import Table


@dataclass(frozen=True)
class Workspace:
    """A run's storage. If ``alias`` is set, predictions use registry models, not the run's."""

    spark: SparkSession
    root: str
    run_id: str = "default"
    alias: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, file_format
        )

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def demand(self) -> Table:
        return self.table("demand", schemas.DEMAND_TABLE, ["target", "split"], "csv")

    @property
    def weather(self) -> Table:
        return self.table("weather", schemas.WEATHER_TABLE, ["split"], "csv")

    @property
    def features(self) -> Table:
        return self.table("features", schemas.FEATURE_TABLE, ["target", "split"])

    @property
    def registry(self) -> Registry:
        return Registry(self.spark, f"{self.root}/registry")

    def bundle(self, target: str) -> Bundle:
        validate_choices("target", [target], TARGETS)
        return Bundle(self.spark, f"{self.root}/runs/{self.run_id}/{target}")

    def forecaster(self) -> Forecaster:
        if self.alias:
            return self.registry.forecaster(self.alias)
        return Forecaster.load([self.bundle(target) for target in TARGETS])

    def unfinished(
        self, artifact: Artifact, targets: Sequence[str], force: bool
    ) -> list[str]:
        """Return the targets that are missing ``artifact``, or all of them if ``force`` is set."""
        return [
            name
            for name in targets
            if not self.bundle(name).table(artifact).exists() or force
        ]

    def save(
        self, artifact: Artifact, df: DataFrame, targets: Sequence[str] = TARGETS
    ) -> None:
        """Write each target's rows of ``df`` to that target's bundle."""

        def write_target(target: str) -> None:
            self.bundle(target).table(artifact).write(
                df.filter(col("target") == target)
            )

        map_concurrently(self.spark, write_target, targets)

    def load(
        self,
        artifact: Artifact,
        targets: Sequence[str] = TARGETS,
        optional: bool = False,
    ) -> DataFrame:
        return read_all([self.bundle(target) for target in targets], artifact, optional)

    def export(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> Table:
        """Write ``df`` to this run's exports directory for downstream consumers."""
        path = f"runs/{self.run_id}/exports/{name}"
        table = self.table(
            path, df.schema.toNullable().toDDL(), partition_by, file_format
        )
        table = replace(table, compression=compression)
        table.write(df)
        return table
