"""Store token ids in seekable Zstandard shards with random access to individual documents.

A store is a folder with three parts:

- ``tokens/*.zst``: each frame holds the little-endian token ids of a few whole documents. The last
  frame is the shard index, stored as 64-bit integers: the bytes per token id, then each document's
  id, frame and length.
- ``catalog``: a Parquet table mapping each document to its shard file.
- ``shards``: a Parquet table of shard files and their offsets in the global token stream.

Each task attempt writes uniquely named files, and only files from committed attempts are recorded
in the tables. Losing an executor can therefore leave orphan files but cannot corrupt the store.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from stationflow.cluster import arrow_schema, get_parallelism
from stationflow.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    chunk_by_size,
    slice_batches,
)
from stationflow.llm.corpus import documents, small_batches
from stationflow.llm.seekable_zstd import SeekableReader, SeekableWriter
from stationflow.llm.tokenizing import Encoder
from stationflow.operators.ordering import running_totals
from stationflow.sources.archives import resolve_file_system
from stationflow.sources.journal import qualify_path

CATALOG_SCHEMA = "doc_id long, file string, n_tokens long"
TOKENS_SCHEMA = "doc_id long, start long, ids binary"


class ShardWriter:
    """Packs documents into frames of about ``frame_bytes``. Larger ones get their own frame."""

    def __init__(self, sink: BinaryIO, id_bytes: int, frame_bytes: int):
        self._frames = SeekableWriter(sink)
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._directory = np.empty((0, 3), "<i8")

    @property
    def n_tokens(self) -> int:
        return int(self._directory[:, 2].sum())

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        ids = ids.astype(f"<u{self._id_bytes}")
        offsets = lengths_to_offsets(lengths)
        frames = np.empty_like(lengths)
        for start, end in chunk_by_size(lengths * self._id_bytes, self._frame_bytes):
            frames[start:end] = self._frames.n_frames
            self._frames.add_frame(ids[offsets[start] : offsets[end]].tobytes())
        self._directory = np.vstack(
            [self._directory, np.column_stack([doc_ids, frames, lengths])]
        )

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Write the shard index and the seek table, and return the document ids and lengths."""
        self._frames.add_frame(
            np.append(self._id_bytes, self._directory).astype("<i8").tobytes()
        )
        self._frames.finish()
        return self._directory[:, 0], self._directory[:, 2]


class ShardReader:
    """Random-access reader for one shard. It does not need Spark, so training code can use it."""

    def __init__(self, source: BinaryIO):
        self._frames = SeekableReader(source)
        shard_index = np.frombuffer(
            self._frames.frame(self._frames.n_frames - 1), "<i8"
        )
        self._id_type = f"<u{shard_index[0]}"
        self.doc_ids, self._frame_of, self.lengths = shard_index[1:].reshape(-1, 3).T
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._within = (
            self.starts - self.starts[np.searchsorted(self._frame_of, self._frame_of)]
        )
        self._open_frame, self._content = None, None

    def ids(self, row: int) -> np.ndarray:
        """Return the token ids of ``doc_ids[row]``, reading and decompressing only its frame."""
        if (frame := self._frame_of[row]) != self._open_frame:
            self._content = np.frombuffer(self._frames.frame(frame), self._id_type)
            self._open_frame = frame
        return self._content[self._within[row] :][: self.lengths[row]]


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int = 0,
        frame_bytes: int = 64 * 1024,
        shard_tokens: int = 16_000_000,
        docs_per_task: int = 40_000,
    ) -> "TokenStore":
        """Tokenize each full text, append ``end_id``, and write in ascending ``doc_id`` order.

        An empty text is stored as just ``end_id``. Rows are not deduplicated, so a document
        repeated by a data mix is stored several times consecutively; different texts with the same
        id are ordered by hash. A shard is closed once it reaches ``shard_tokens``. The write fails
        if the folder already contains a store.
        """
        store = cls(docs.sparkSession, qualify_path(docs.sparkSession, folder))
        tokenizer_json = store.spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        )
        max_token_id = max(end_id, Encoder(tokenizer_json.value).greatest_id)
        id_bytes = 2 if max_token_id < 1 << 16 else 4
        tokens_uri = f"{store.folder}/tokens"
        schema = arrow_schema(CATALOG_SCHEMA)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pending, encoder = slice_batches(batches), None
            fs, tokens_folder = resolve_file_system(tokens_uri)
            for first_batch in pending:
                encoder = encoder or Encoder(tokenizer_json.value)
                name = f"{uuid.uuid4().hex}.zst"
                fs.create_dir(tokens_folder)
                with fs.open_output_stream(
                    f"{tokens_folder}/{name}", compression=None
                ) as sink:
                    writer = ShardWriter(sink, id_bytes, frame_bytes)
                    for batch in chain([first_batch], pending):
                        ids, offsets = encoder.encode(batch["text"])
                        ids_with_eos = np.insert(ids, offsets[1:], end_id)
                        writer.add(
                            batch["doc_id"].to_numpy(),
                            ids_with_eos,
                            np.diff(offsets) + 1,
                        )
                        if writer.n_tokens >= shard_tokens:
                            break
                    doc_ids, lengths = writer.finish()
                yield pa.record_batch(
                    [doc_ids, [name] * len(doc_ids), lengths], schema=schema
                )

        df = documents(docs)
        n_tasks = get_parallelism(df) * max(
            1, round(df.count() / docs_per_task / get_parallelism(df))
        )
        # Salting lets range partitioning split rows with the same doc_id across partitions.
        sort_keys = {"tie": xxhash64("text"), "salt": spark_partition_id()}
        sorted_df = (
            df.withColumns(sort_keys)
            .repartitionByRange(n_tasks, "doc_id", *sort_keys)
            .sortWithinPartitions("doc_id", "tie")
            .drop(*sort_keys)
        )
        catalog = sorted_df.mapInArrow(write_shards, CATALOG_SCHEMA)
        catalog = catalog.withColumn("place", monotonically_increasing_id())
        with small_batches(store.spark):
            catalog.write.parquet(f"{store.folder}/catalog")
        store._write_shard_table()
        return store

    def catalog(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/catalog")

    def shards(self) -> DataFrame:
        """Return each shard's ``file``, global ``start`` offset and ``n_tokens``."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def read(
        self, doc_ids_df: DataFrame | None = None, files_per_task: int = 2
    ) -> DataFrame:
        """Return ``doc_id``, global ``start`` offset, and ``ids`` as little-endian 32-bit integers.

        If ``doc_ids_df`` is given, only frames containing its ``doc_id`` values are read. Ids
        missing from the store produce no rows. A frame checksum mismatch fails the job.
        """
        shards = self.shards()
        n_tasks = max(
            get_parallelism(shards), math.ceil(shards.count() / files_per_task)
        )
        if doc_ids_df is not None:
            matched_df = self.catalog().join(
                doc_ids_df.select("doc_id").distinct(), "doc_id"
            )
            shards = shards.join(
                matched_df.groupBy("file").agg(collect_set("doc_id").alias("wanted")),
                "file",
            )
        tokens_uri = f"{qualify_path(self.spark, self.folder)}/tokens"
        schema = arrow_schema(TOKENS_SCHEMA)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, tokens_folder = resolve_file_system(tokens_uri)
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                with fs.open_input_file(f"{tokens_folder}/{shard['file']}") as source:
                    reader = ShardReader(source)
                    requested_ids = shard.get("wanted", reader.doc_ids)
                    rows = np.flatnonzero(np.isin(reader.doc_ids, requested_ids))
                    for start, end in chunk_by_size(
                        4 * reader.lengths[rows], SLICE_BYTES
                    ):
                        chunk = rows[start:end]
                        ids = [reader.ids(row).astype("<u4").tobytes() for row in chunk]
                        offsets = shard["start"] + reader.starts[chunk]
                        yield pa.record_batch(
                            [reader.doc_ids[chunk], offsets, ids], schema=schema
                        )

        return shards.repartition(n_tasks).mapInArrow(read_shards, TOKENS_SCHEMA)

    def _write_shard_table(self) -> None:
        agg_exprs = F.min("place").alias("place"), F.sum("n_tokens").alias("n_tokens")
        shard_sizes = self.catalog().groupBy("file").agg(*agg_exprs)
        start = (col("n_tokens_so_far") - col("n_tokens")).alias("start")
        cumulative_df = running_totals(shard_sizes, [], ["place"], ["n_tokens"])
        cumulative_df.select("file", start, "n_tokens").write.parquet(
            f"{self.folder}/shards"
        )
