import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stationflow.llm import ngram_counts, queries
from stationflow.llm.language_model import score_documents
from stationflow.llm.ngram_counts import pack, unpack
from tests.helpers import sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, sample_texts, words


def markov_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text in which each word is largely predictable from the previous one."""
    states = [rng.randrange(40)]
    for _ in range(n_words - 1):
        states.append((states[-1] * 7 + int(40 ** rng.random() ** 3)) % 40)
    return " ".join(f"w{state}" for state in states)


class ReferenceTrigramModel:
    """Reference trigram model that stores its n-gram counts in dictionaries."""

    def __init__(self, texts, vocab_size: int):
        self.uniform = 1 / (vocab_size + 1)
        self.grams = Counter()
        self.contexts = Counter()
        for ngram in (
            ngram for text in texts for ngrams in self.events(text) for ngram in ngrams
        ):
            self.grams[ngram] += 1
            self.contexts[ngram[:-1]] += 1

    @staticmethod
    def events(text):
        tokens = (0, 0, *words(text), 1)
        return [
            [tokens[end - n : end] for n in (1, 2, 3)]
            for end in range(3, len(tokens) + 1)
        ]

    def components(self, text):
        for ngrams in self.events(text):
            with_seen_context = [ngram for ngram in ngrams if self.contexts[ngram[:-1]]]
            bucket = len(with_seen_context), int(
                2 * math.log2(self.contexts[with_seen_context[-1][:-1]])
            )
            estimates = [
                self.grams[ngram] / self.contexts[ngram[:-1]]
                for ngram in with_seen_context
            ]
            yield bucket, np.array([self.uniform, *estimates])


def converged_weights(estimates: list, n_components: int) -> np.ndarray:
    estimates = np.reshape(estimates, (-1, n_components))
    weights = np.ones(n_components)
    for _ in range(200):
        weights = 1 + (estimates * weights / (estimates @ weights)[:, None]).sum(0)
    return weights / weights.sum()


def test_scores_match_reference_implementation(spark):
    rng = random.Random(9)
    texts = [
        markov_text(rng, rng.randrange(1, 120)) for _ in range(240)
    ] + EDGE_CASE_TEXTS
    retained = texts[2::4] + texts[3::4]
    deleted = texts[0::4]
    vocab_size = len({word for text in retained + deleted for word in words(text)}) + 1
    held_out, model = defaultdict(list), ReferenceTrigramModel(retained, vocab_size)
    for bucket, estimates in (
        event for text in deleted for event in model.components(text)
    ):
        held_out[bucket].append(estimates)
    weights = {
        bucket: converged_weights(rows, bucket[0] + 1)
        for bucket, rows in held_out.items()
    }
    model = ReferenceTrigramModel(retained + deleted, vocab_size)
    expected = [
        sum(
            math.log10(np.average(p, weights=weights.get(b)))
            for b, p in model.components(text)
        )
        for text in texts
    ]

    fold = col("doc_id") % 4
    docs = make_corpus(spark, enumerate(texts))
    scores = score_documents(docs, fold != 1, deleted=fold == 0, block_bytes=4000)
    scores = scores.sort("doc_id").toPandas()
    assert list(scores.score) == pytest.approx(expected, rel=0.02)
    unseen = scores[:240][~scores.trained_on[:240]]
    assert unseen.score.sum() > 0.7 * unseen.unigram_score.sum()


def test_handles_duplicate_rows_no_training_rows_and_empty_input(spark):
    docs = make_corpus(spark, [(-1, "A b"), (-1, "A b"), (None, "c"), (2, "a z")])
    scores = score_documents(docs, col("doc_id") < 0, order=2)
    assert [row[:5] for row in sorted_rows(scores)] == [(-1, True, 3, 3, 6)] * 2 + [
        (2, False, 3, 2, 6)
    ]
    untrained = score_documents(docs, lit(None).cast("boolean"), order=1)
    assert {row[1:] for row in untrained.collect()} == {(False, 3, 0, 0, 0.0, 0.0)}
    assert score_documents(make_corpus(spark, []), lit(True), order=1).isEmpty()


@pytest.mark.parametrize("values", [[], [0], [255, 256], [2**64 - 1, 3]])
def test_packing_round_trips(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


@pytest.mark.parametrize("through_relays", [False, True])
def test_language_model_report_on_sample_corpus(
    spark, sample_dir, monkeypatch, through_relays
):
    if through_relays:
        monkeypatch.setattr(ngram_counts, "KEYS_PER_SHARD", 4_000)
        monkeypatch.setattr(ngram_counts, "MESSAGES_PER_SENDER", 3)
    tokens = {
        doc_id: [*words(text), 0] for doc_id, text in sample_texts(sample_dir).items()
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    report = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(tokens)
    for row in report:
        train_counts = [counts[token] for token in tokens[row.doc_id]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        assert row[1:5] == (
            row.doc_id in held_out,
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
        )
        assert (
            row.base_score == pytest.approx(base_score, rel=1e-9)
            and -math.inf < row.score < 0
        )
    unseen = [row for row in report if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)
