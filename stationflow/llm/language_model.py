"""Score documents with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of each order. Mixture weights are bucketed by the length and frequency of the longest observed
context. They are fitted by expectation-maximisation (EM) on a held-out ("deleted") split of the
training documents, using counts from the retained split. Scoring uses counts from both splits.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when, xxhash64

from stationflow.cluster import get_parallelism
from stationflow.llm.batches import SLICE_BYTES, combine_hashes, lengths_to_offsets
from stationflow.llm.corpus import (
    documents,
    checkpoint_and_clean_shuffle,
    sum_over_batches,
)
from stationflow.llm.ngram_counts import Block, PackedCorpus, pack, unpack

SCORES_SCHEMA = """doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long,
    unigram_score double, score double"""

_UNTRAINED, _RETAINED, _DELETED = range(3)
# Sentinel hashes for the start-of-document and end-of-document tokens.
_START, _END = np.uint64(1), np.uint64(2)
_FREQUENCY_CLASSES = 128
_LOCAL_STEPS = 12
_TOKENS_PER_EM_TASK = 5_000_000


def _first_token_offsets(block: Block) -> np.ndarray:
    return lengths_to_offsets(block.lengths + 1)[:-1]


def _ngram_hashes(block: Block) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for orders 1, 2 and so on."""
    ngrams = tokens = np.insert(
        block.words, lengths_to_offsets(block.lengths)[1:], _END
    )
    while True:
        yield ngrams
        history = np.roll(ngrams, 1)
        history[_first_token_offsets(block)] = _START
        ngrams = combine_hashes(history, tokens)


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and their counts in two columns: retained and held-out."""
    keys, counts = np.unique(
        next(islice(_ngram_hashes(block), order - 1, None)), return_counts=True
    )
    return keys, np.outer(counts, [block.role == _RETAINED, block.role == _DELETED])


def _token_counts(block: Block, totals: list[np.ndarray], n_columns: int) -> np.ndarray:
    """Return n-gram counts by order and token, summed over the first ``n_columns`` splits."""
    return np.stack(
        [
            total.reshape(-1, 2)[:, :n_columns].sum(1)[
                np.unique(ngrams, return_inverse=True)[1]
            ]
            for total, ngrams in zip(totals, _ngram_hashes(block))
        ]
    )


@dataclass(frozen=True)
class _Estimator:
    """Estimates probabilities from counts over ``n_docs`` documents and ``n_tokens`` tokens."""

    n_docs: int
    n_tokens: int
    n_distinct: int

    def components(
        self, counts: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its probability under the uniform model and each order."""
        buckets = np.zeros(counts.shape[1], np.int32)
        estimates = np.full(
            (len(counts) + 1, counts.shape[1]), 1 / (self.n_distinct + 1)
        )
        context_counts = np.full(counts.shape[1], float(self.n_tokens))
        for order, ngram_counts in enumerate(counts, 1):
            estimates[order] = ngram_counts / np.maximum(context_counts, 1)
            has_context = context_counts > 0
            buckets[has_context] = order * _FREQUENCY_CLASSES + 2 * np.log2(
                context_counts[has_context]
            )
            # The context for the next order is the n-gram ending at the previous token.
            context_counts = np.roll(ngram_counts, 1).astype(float)
            context_counts[doc_offsets] = self.n_docs
        return buckets, estimates


def _build_estimator(
    corpus: PackedCorpus, roles: Sequence[int], vocab_size: int
) -> _Estimator:
    n_docs = sum(corpus.n_docs.get(role, 0) for role in roles)
    n_words = sum(corpus.n_words.get(role, 0) for role in roles)
    return _Estimator(n_docs, n_docs + n_words, vocab_size)


def _expected_counts(
    weights: np.ndarray, buckets: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute expected token counts per mixture component and bucket."""
    responsibilities = weights[:, buckets] * estimates
    responsibilities /= responsibilities.sum(0)
    return np.stack(
        [np.bincount(buckets, resp, weights.shape[1]) for resp in responsibilities]
    )


def _update_weights(expected: np.ndarray) -> np.ndarray:
    """Run the M-step, applying add-one smoothing only to components with an observed context."""
    max_orders = np.arange(expected.shape[1]) // _FREQUENCY_CLASSES
    smoothed = expected + (np.arange(len(expected))[:, None] <= max_orders)
    return smoothed / smoothed.sum(0)


def _fit_weights(
    corpus: PackedCorpus,
    counts_by_order: list[DataFrame],
    estimator: _Estimator,
    max_steps: int,
) -> np.ndarray:
    """Fit mixture weights by EM, until at most 0.1% of held-out tokens shift between components."""

    def pack_held_out_counts(
        block: Block, totals: list[np.ndarray]
    ) -> list[list[bytes]]:
        return [
            [pack(_token_counts(block, totals, 1))],
            [pack(_first_token_offsets(block))],
        ]

    schema = "counts binary, firsts binary"
    held_out = corpus.with_counts(
        counts_by_order, pack_held_out_counts, schema, _DELETED
    )
    n_tasks = math.ceil(corpus.n_words.get(_DELETED, 0) / _TOKENS_PER_EM_TASK)
    held_out = checkpoint_and_clean_shuffle(
        held_out.repartition(max(n_tasks, get_parallelism(held_out)))
    )
    order = len(counts_by_order)

    def run_local_em(
        initial_expected: np.ndarray, n_local_steps: int, batch: pa.RecordBatch
    ) -> np.ndarray:
        total = np.zeros_like(initial_expected)
        for counts, doc_offsets in zip(batch["counts"], batch["firsts"]):
            counts = unpack(counts.as_py()).reshape(order, -1)
            expected = initial_expected
            components = estimator.components(counts, unpack(doc_offsets.as_py()))
            for _ in range(n_local_steps):
                expected = _expected_counts(_update_weights(expected), *components)
            total += expected
        return total

    expected = np.zeros((order + 1, (order + 1) * _FREQUENCY_CLASSES))
    # Warm start: each block iterates locally in the first pass, which saves most global passes.
    for n_local_steps in [_LOCAL_STEPS] + [1] * max_steps:
        prev_expected = expected
        expected = sum_over_batches(
            held_out,
            partial(run_local_em, prev_expected, n_local_steps),
            prev_expected.shape,
        )
        if abs(expected - prev_expected).sum() / 2 <= 1e-3 * expected.sum():
            break
    return _update_weights(expected)


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    deleted: Column | None = None,
    max_steps: int = 30,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Train on rows where ``trains`` is true, and return ``SCORES_SCHEMA`` columns for every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended, so an empty
    text has one token. ``score`` is the text's log10 probability, with all out-of-vocabulary words
    treated as the same token. ``unigram_score`` is a unigram baseline with add-one smoothing. No
    n-grams are pruned. Duplicate rows are counted and scored once per occurrence. Both scores are
    0 if there are no training rows.

    ``deleted`` selects the training rows held out to fit the mixture weights. The default is a 10%
    sample by text hash, so duplicates cannot leak across the split.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    if deleted is None:
        deleted = pmod(xxhash64("text"), lit(10)) == 0
    role = (
        when(trains & deleted, _DELETED).when(trains, _RETAINED).otherwise(_UNTRAINED)
    )
    corpus = PackedCorpus.of(documents(docs, role.alias("role")), block_bytes)
    counts_by_order = [
        corpus.count(partial(_count_ngrams, n)) for n in range(1, order + 1)
    ]
    vocab_size = counts_by_order[0].agg(F.sum("n_counted")).first()[0] or 0
    retained_estimator = _build_estimator(corpus, [_RETAINED], vocab_size)
    full_estimator = _build_estimator(corpus, [_RETAINED, _DELETED], vocab_size)
    weights = _fit_weights(corpus, counts_by_order, retained_estimator, max_steps)

    def score_block(block: Block, totals: list[np.ndarray]) -> list[np.ndarray]:
        counts = _token_counts(block, totals, 2)
        doc_offsets = _first_token_offsets(block)
        buckets, estimates = full_estimator.components(counts, doc_offsets)
        mixture_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
        )
        unigram_probs = (counts[0] + 1) / (full_estimator.n_tokens + vocab_size + 1)
        return [
            block.doc_ids,
            np.full(len(doc_offsets), block.role != _UNTRAINED),
            block.lengths + 1,
            np.add.reduceat(counts[0] > 0, doc_offsets, dtype=np.int64),
            np.full(len(doc_offsets), full_estimator.n_tokens),
            np.add.reduceat(np.log10(unigram_probs), doc_offsets),
            np.add.reduceat(np.log10(mixture_probs), doc_offsets),
        ]

    return corpus.with_counts(counts_by_order, score_block, SCORES_SCHEMA)
