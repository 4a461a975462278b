"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All but the last return rows of ``docs`` with the schema unchanged. Every
stage treats null text as empty, drops rows with a null ``doc_id``, keeps or drops rows with the
same id together, and returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from stationflow.cluster import new_scratch_path, session_builder
from stationflow.llm.corpus import exclude_documents
from stationflow.llm.decontamination import find_contamination
from stationflow.llm.jaccard_join import JaccardJoin
from stationflow.llm.mixing import apply_mix, cyclic_weights, plan_mix
from stationflow.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    token_checksums,
    toxicity_verdicts,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the model classifies as toxic."""
    predictions = toxicity_verdicts(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, predictions.filter("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by Jaccard similarity of five-word shingles.

    The lowest id in each connected component is kept, as are all documents with no words.
    """
    components = JaccardJoin.of(docs, width=5, threshold=0.8).components()
    return exclude_documents(docs, components.filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    overlap = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, overlap.filter("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(*SOURCE_WEIGHTS)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token ids and return its position, checksum and ``store`` directory."""
    return token_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a table of documents into token files.")
    parser.add_argument(
        "inputs", help="the folder of the tables documents, labels and benchmark"
    )
    input_dir = parser.parse_args().inputs
    checksums_df = run(session_builder("corpus-pipeline").getOrCreate(), input_dir)
    checksums_df.groupBy("store").sum("n_tokens").show(truncate=False)


if __name__ == "__main__":
    main()
