"""Synthetic documents for tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow.cluster import create_local_df

ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WHITESPACE_DELIMITED_WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é\u00a0İ \u212a 😀😀 \x00 a\x1cb",
    "same " * 30_000,
]
# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "words",
    "row",
    "count",
    "size",
    "label",
    "role",
    "digest",
    "copies",
    "key",
    "_salt",
)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic words, heavily skewed toward the start of the vocabulary."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def words(
    text: str | None, pattern: re.Pattern = WHITESPACE_DELIMITED_WORD
) -> list[str]:
    return pattern.findall((text or "").encode().lower().decode())


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    names = [column.split()[0] for column in schema.split(",")]
    return create_local_df(spark, [dict(zip(names, row)) for row in rows], schema)


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    docs = table(
        spark, list(rows), "doc_id long, text string, source string"
    ).repartition(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def sample_texts(sample_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
