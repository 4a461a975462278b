"""Report queries that run each corpus operator with production settings on a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from stationflow.cluster import new_scratch_path
from stationflow.llm.decontamination import find_contamination
from stationflow.llm.exact_dedup import deduplicate
from stationflow.llm.jaccard_join import JaccardJoin
from stationflow.llm.language_model import score_documents
from stationflow.llm.license_scan import find_licenses
from stationflow.llm.license_templates import FAMILY_PHRASES
from stationflow.llm.mixing import cyclic_weights, plan_mix
from stationflow.llm.token_store import TokenStore
from stationflow.llm.toxicity import score_toxicity
from stationflow.llm.url_filter import classify_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules (host, path, verdict)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. CRC32 lets other tools reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. The ``base`` columns cover only ``FAMILY_PHRASES``."""

    def format_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{notices_col}.label")), ",")

    family_names = [template.name for template in FAMILY_PHRASES]
    licenses = find_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice.template.isin(family_names)
    )
    return licenses.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    return classify_urls(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def token_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to a new token store in shared storage, then read back and checksum them."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore.write(
        docs, new_scratch_path(docs.sparkSession, "tokens"), tokenizer_file
    )
    return store.read().select(
        "doc_id",
        "start",
        expr("length(ids) DIV 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
        lit(store.folder).alias("store"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and report each document's offset, length and checksum."""
    return token_checksums(read_table(spark, data_dir, "documents")).drop("store")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(*SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    dedup_results, _ = deduplicate(read_table(spark, data_dir, "documents"))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a trigram model trained on 6/7 of the corpus."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), trains=~in_fold(7, 2)
    )
    return scores.select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )


def toxicity_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` for toxicity, holding out a third of the labels for evaluation."""
    held_out = in_fold(3, 1)
    scores, _ = score_toxicity(docs, labels.filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it should be rejected."""
    return toxicity_verdicts(
        *(read_table(spark, data_dir, t) for t in ("documents", "labels"))
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, width=3, threshold=0.9).components()
