"""Model registry with numbered versions per target and a production alias."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stationflow.cluster import map_concurrently
from stationflow.models.bundle import (
    BASELINES,
    ENCODER,
    Artifact,
    Bundle,
    Forecaster,
    read_all,
)
from stationflow.schemas import SAVED_MODELS
from stationflow.settings import TARGETS
from stationflow.sources.tables import NotStoredError, Table

PRODUCTION = "production"


@dataclass(frozen=True)
class Registry:
    """Store model versions and their aliases.

    A single JSON marker commits a new version and the alias update atomically, so a target always
    has exactly one production version, even if a registration is interrupted.
    """

    spark: SparkSession
    folder: str

    @staticmethod
    def model_name(target: str) -> str:
        return f"demand-{target}"

    def register(
        self,
        target: str,
        model_df: DataFrame,
        source: str,
        artifacts: Mapping[Artifact, DataFrame] | None = None,
    ) -> int:
        """Register the single-row ``model_df`` as the production version and return its number.

        ``artifacts`` are stored with the model; serving requires the encoder and baselines.
        ``source`` identifies the model's origin. Registering the same source again is a no-op.
        """
        table = self._table(target)
        versions = table.notes().get("versions", {})
        if source not in versions:
            version = versions[source] = len(versions) + 1
            bundle = self.bundle(target, version)
            map_concurrently(
                self.spark,
                lambda artifact: bundle.table(artifact).write(artifacts[artifact]),
                artifacts or (),
            )
            metadata = {
                "model_name": self.model_name(target),
                "registered": {"source": source, "version": version},
                "aliases": {PRODUCTION: version},
                "versions": versions,
            }
            table.write(
                model_df.withColumn("version", lit(version)), [(version,)], metadata
            )
        return versions[source]

    def promote(self, target: str, version: int) -> None:
        """Point the production alias at a registered version, which may be an older one."""
        if version not in self.numbers(target):
            raise NotStoredError(f"{self.model_name(target)} has no version {version}")
        if self.aliased().get(target) != version:
            self._table(target).annotate({"aliases": {PRODUCTION: version}})

    def numbers(self, target: str) -> list[int]:
        return sorted(self._table(target).notes().get("versions", {}).values())

    def aliased(self, alias: str = PRODUCTION) -> dict[str, int]:
        """Resolve ``alias`` to a version number for each target that defines it."""
        aliases_by_target = {
            target: self._table(target).notes().get("aliases", {}) for target in TARGETS
        }
        return {
            target: aliases[alias]
            for target, aliases in aliases_by_target.items()
            if alias in aliases
        }

    def bundle(self, target: str, version: int) -> Bundle:
        """Return the bundle of lookup tables and reports for a model version."""
        return Bundle(
            self.spark, f"{self.folder}/{self.model_name(target)}-parts/{version}"
        )

    def forecaster(self, alias: str = PRODUCTION) -> Forecaster:
        """Build a forecaster from the aliased versions, each with its own encoder and baselines."""
        if not (versions := self.aliased(alias)):
            raise NotStoredError(
                f"no model in {self.folder} has a version called {alias}"
            )
        bundles = [self.bundle(target, version) for target, version in versions.items()]
        model_dfs = [
            self._table(target).read([(version,)])
            for target, version in versions.items()
        ]
        lookup_dfs = (read_all(bundles, artifact) for artifact in (ENCODER, BASELINES))
        return Forecaster.of(
            reduce(DataFrame.unionByName, model_dfs), *lookup_dfs, versions
        )

    def load(self, target: str, alias: str = PRODUCTION) -> DataFrame:
        """Load the row of the model version that ``alias`` points to."""
        table = self._table(target)
        version = table.notes().get("aliases", {}).get(alias)
        if version is None:
            raise NotStoredError(
                f"{self.model_name(target)} has no version called {alias}"
            )
        return self._described(target, table.read([(version,)]))

    def versions(self, target: str) -> DataFrame:
        """Return all stored versions of a target's model."""
        versions_df = self._table(target).read_existing(
            (version,) for version in self.numbers(target)
        )
        return self._described(target, versions_df)

    def _table(self, target: str) -> Table:
        path = f"{self.folder}/{self.model_name(target)}"
        return Table(self.spark, path, f"{SAVED_MODELS}, version int", ["version"])

    def _described(self, target: str, df: DataFrame) -> DataFrame:
        production_version = (
            self._table(target).notes().get("aliases", {}).get(PRODUCTION)
        )
        alias = when(col("version") == production_version, PRODUCTION)
        return df.withColumns(
            {"model_name": lit(self.model_name(target)), "alias": alias}
        )
