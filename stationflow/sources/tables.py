"""Job output tables with atomic commits.

Spark writes each output to a new ``write=...`` directory, and a commit marker then records which
directories are current. A job that fails midway leaves no marker, a forced rerun replaces
partitions atomically, and no job ever deletes or overwrites a file.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationflow.cluster import enable_unsorted_writes, create_local_df, materialize
from stationflow.schemas import column_names, require_names
from stationflow.sources.journal import Journal, list_names

type Partition = tuple[str | int, ...]
type Merge = Callable[[DataFrame, DataFrame], DataFrame]

# Station names may contain quotes, line breaks and surrounding spaces, and must round-trip intact.
_CSV = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "enforceSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable (one task reads each), so cap their size.
    "maxRecordsPerFile": 2_000_000,
}
# Parquet drops dictionary encoding unless it saves space on a column's first page, which by default
# has fewer rows than a year has 15-minute slots. The usual page size limit in bytes still applies.
_PARQUET = {"parquet.page.row.count.limit": 200_000}
_OPTIONS = {"parquet": _PARQUET, "csv": _CSV, "json": {"ignoreNullFields": False}}


class NotStoredError(FileNotFoundError):
    """Raised when a required table or partition has not been committed."""


@dataclass(frozen=True)
class Table:
    """A Parquet, CSV or JSON Lines table. Partition values must be plain words or numbers."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    compression: str | None = None

    def exists(self) -> bool:
        return self._markers.latest() is not None

    def notes(self) -> dict:
        """Return the metadata recorded with the latest commit."""
        return self._marker()["notes"]

    def missing(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Return the ``partitions`` that are not committed. A committed partition may be empty."""
        committed = self._marker()["partitions"]
        return [
            values for values in partitions if self._subfolder(values) not in committed
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, all of which must be committed."""
        partitions = None if partitions is None else list(partitions)
        if not self.exists():
            raise NotStoredError(f"nothing is stored in {self.folder}")
        if partitions and (missing := self.missing(partitions)):
            raise NotStoredError(
                f"{self.folder} lacks {', '.join(map(self._subfolder, missing))}"
            )
        return self.read_existing(partitions)

    def read_existing(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Like ``read``, but treat a missing table or partition as empty."""
        committed = self._marker()["partitions"]
        columns = column_names(self.schema)
        requested = (
            committed if partitions is None else map(self._subfolder, partitions)
        )
        writes = {
            subdir: committed[subdir] for subdir in requested if committed.get(subdir)
        }
        if not writes:
            return create_local_df(self.spark, [], self.schema)
        # Spark would silently return nulls for a schema column that is missing from an older file.
        for subdir, write in writes.items():
            require_names(write["columns"], columns, f"{self.folder}/{subdir}")
        paths = [
            f"{self.folder}/{write['folder']}/{subdir}"
            for subdir, write in writes.items()
        ]
        reader = self.spark.read.options(
            basePath=self.folder, **_OPTIONS[self.file_format]
        )
        return reader.load(paths, self.file_format, self.schema).select(*columns)

    def write(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        notes: dict | None = None,
    ) -> int:
        """Replace the given partitions with ``df``, or the whole table by default.

        Returns the number of partitions for which files were written.
        """
        columns = column_names(self.schema)
        write_dir = f"write=w{uuid.uuid4().hex}"
        require_names(df.columns, columns, f"the output for {self.folder}")
        enable_unsorted_writes(df.sparkSession)
        codec = {"compression": self.compression} if self.compression else {}
        df.select(*columns).write.options(**_OPTIONS[self.file_format], **codec).save(
            f"{self.folder}/{write_dir}",
            self.file_format,
            partitionBy=list(self.partition_by),
        )
        written = dict.fromkeys(
            self._subfolders_in(write_dir), {"folder": write_dir, "columns": columns}
        )
        base_partitions = {}
        if partitions is not None:
            replaced = dict.fromkeys(map(self._subfolder, partitions))
            if unexpected := sorted(written.keys() - replaced.keys()):
                raise ValueError(
                    f"rows lie outside the partitions to replace: {', '.join(unexpected)}"
                )
            base_partitions = self._marker()["partitions"] | replaced
        self._markers.append(
            {"partitions": base_partitions | written, "notes": notes or {}}
        )
        return len(written)

    def upsert(self, updates: DataFrame, merge: Merge, notes: dict) -> None:
        """Rewrite the partitions affected by ``updates`` with ``merge(existing, updates)``."""
        updates = materialize(updates)
        partitions = [
            tuple(row)
            for row in updates.select(*self.partition_by).distinct().collect()
        ]
        merged = merge(self.read_existing(partitions), updates)
        self.write(merged.hint("rebalance", *self.partition_by), partitions, notes)

    def annotate(self, notes: dict) -> None:
        """Merge ``notes`` into the commit metadata without changing any data."""
        marker = self._marker()
        self._markers.append(marker | {"notes": marker["notes"] | notes})

    @property
    def _markers(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/_markers")

    def _marker(self) -> dict:
        return self._markers.latest() or {"partitions": {}, "notes": {}}

    def _subfolder(self, values: Partition) -> str:
        pairs = zip(self.partition_by, values, strict=True)
        return "".join(f"{column}={value}/" for column, value in pairs)

    def _subfolders_in(self, write_dir: str) -> list[str]:
        subdirs = [""]
        for column in self.partition_by:
            subdirs = [
                f"{parent}{name}/"
                for parent in subdirs
                for name in list_names(
                    self.spark, f"{self.folder}/{write_dir}/{parent}"
                )
                if name.startswith(f"{column}=")
            ]
        return subdirs
