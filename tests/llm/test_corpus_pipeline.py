"""Pipeline tests on a synthetic corpus with toxic, duplicate and contaminated documents."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stationflow.llm.token_store import TokenStore
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, random_text, table

TOXIC = range(300, 330)
COPIES = range(400, 410)
QUOTING = range(500, 505)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(13)
    data_dir = tmp_path_factory.mktemp("corpus")
    question = random_text(rng, 25)
    texts = {n: random_text(rng, rng.randrange(80, 200)) for n in range(200)}
    texts |= {n: f"{random_text(rng, 90)} you pathetic stupid scum" for n in TOXIC}
    texts |= {n: texts[n % 5] + " more" * (n % 2) for n in COPIES}
    texts |= {n: f"{random_text(rng, 90)} {question}" for n in QUOTING}
    texts |= dict(enumerate(EDGE_CASE_TEXTS[:-1], 600))
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in texts.items()]
    docs = make_corpus(spark, [*rows, rows[9], (None, "no id", "a")])
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n in TOXIC)) for n in texts if n % 2]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = table(spark, [(1, question)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, stage), target_ids in zip(corpus_pipeline.STAGES, (TOXIC, COPIES, QUOTING)):
        filtered = stage(spark, docs, corpus_dir).checkpoint()
        assert filtered.schema == docs.schema
        expected = [
            row for row in docs.collect() if row.doc_id not in (None, *target_ids)
        ]
        assert Counter(filtered.collect()) == Counter(expected)
        docs = filtered


def test_token_store_contains_filtered_documents_in_target_mix(
    spark, corpus_dir, tokenizer_file
):
    rows = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    docs = {row.doc_id: row for row in rows}
    written = corpus_pipeline.run(spark, corpus_dir).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    word_counts = Counter()
    stored = TokenStore(spark, written[0].store).read().collect()
    assert sorted(row[:2] for row in stored) == sorted(row[:2] for row in written)
    for row in stored:
        text = tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        assert text == (docs[row.doc_id].text or "")
        assert row.doc_id not in (*TOXIC, *COPIES, *QUOTING)
        word_counts[docs[row.doc_id].source] += len(text.split())
    weights = [
        8 * word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert weights == pytest.approx([5, 2, 1], abs=0.05)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, make_corpus(spark, []), corpus_dir).isEmpty()
