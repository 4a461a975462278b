"""Streaming file sources with exactly-once upserts into tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stationflow.cluster import new_scratch_path
from stationflow.sources.tables import Merge, Table

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files as they arrive in a directory.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling for files. Without
    one, it processes the available files and stops; the next run resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        table_path: str,
        arrival_col: str,
        n_batches: int = REPLAY_BATCHES,
    ) -> "Feed":
        """Create a feed that replays a stored table in several micro-batches, for backfills.

        A table with too few files is first copied, range-partitioned by ``arrival_col``.
        """
        df = spark.read.parquet(table_path)
        if (n_files := len(df.inputFiles())) >= n_batches:
            return cls(spark, table_path, math.ceil(n_files / n_batches))
        replay_dir = new_scratch_path(spark, "replay")
        files_per_batch = max(1, math.ceil(df.rdd.getNumPartitions() / n_batches))
        # Break ties by row position so that a large group with one arrival value is also split.
        indexed = df.withColumn("_position", monotonically_increasing_id())
        partitioned = indexed.repartitionByRange(
            files_per_batch * n_batches, arrival_col, "_position"
        )
        partitioned.drop("_position").write.parquet(replay_dir)
        return cls(spark, replay_dir, files_per_batch)

    def read(self, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def start(self, writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
        """Start a query, storing its checkpoint with its output so the two cannot be mismatched."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{output_dir}/_progress")
        return writer.trigger(**trigger).start()

    def upsert_into(
        self,
        table: Table,
        schema: str,
        aggregate: Callable[[DataFrame], DataFrame],
        merge: Merge,
    ) -> StreamingQuery:
        """Upsert ``aggregate(batch)`` into ``table`` for each micro-batch.

        The batch ID is committed in the same marker as the merged rows, so a batch that Spark
        replays after a restart is applied exactly once.
        """

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id > table.notes().get("batch_id", -1):
                table.upsert(aggregate(batch), merge, {"batch_id": batch_id})

        return self.start(
            self.read(schema).writeStream.foreachBatch(upsert_batch), table.folder
        )
