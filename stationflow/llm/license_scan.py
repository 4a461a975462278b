"""Find license notices using a positional index of their rarest words.

The first pass computes the document frequency of each license word. Each template is then indexed
by its anchors: the words with the highest inverse document frequency (IDF), with their offsets.
The second pass looks up the anchors in every document, keeps candidates whose relative offsets
match the template, verifies the key phrases and scores the remaining words. Anchors come only from
required key phrases, so the index introduces no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stationflow.cluster import arrow_schema
from stationflow.llm.batches import PUNCTUATION_TO_SPACE, slice_batches, split_words
from stationflow.llm.corpus import documents, sum_over_batches
from stationflow.llm.license_templates import TEMPLATES, Template

NOTICES_SCHEMA = (
    "doc_id long, n_words long, notices "
    "array<struct<start: long, end: long, template: string, label: string, score: double>>"
)

_INDEXED_WORDS = 3


class _PositionalIndex:
    """Maps each license vocabulary word to its positions in a concatenated batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[str]):
        words = split_words(texts, PUNCTUATION_TO_SPACE)
        vocab_indices = pc.index_in(
            words.vocabulary, pa.array(vocabulary, pa.large_string())
        )
        ids = vocab_indices.fill_null(-1).to_numpy()[words.codes]
        positions = np.flatnonzero(ids >= 0)
        positions = positions[np.argsort(ids[positions], kind="stable")]
        self.offsets = words.offsets
        self.of_word = np.split(
            positions, np.searchsorted(ids[positions], range(1, len(vocabulary)))
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def near(
        self, word_id: int, rows: np.ndarray, positions: np.ndarray, slop: int
    ) -> np.ndarray:
        """Check whether ``word_id`` occurs within ``slop`` of each position, in the same row."""
        low = np.maximum(positions - slop, self.offsets[rows])
        high = np.minimum(positions + slop + 1, self.offsets[rows + 1])
        return np.searchsorted(self.of_word[word_id], low) < np.searchsorted(
            self.of_word[word_id], high
        )


@dataclass(frozen=True)
class _PostedTemplate:
    """An indexed template: word ``ids``, IDF ``weights`` and the offsets of its anchor words."""

    template: Template
    ids: list[int]
    weights: np.ndarray
    anchors: list[int]

    @classmethod
    def of(
        cls, template: Template, word_to_id: dict[str, int], idf: np.ndarray
    ) -> "_PostedTemplate":
        word_ids = [word_to_id[word] for word in template.words]
        key_offsets = [
            offset for phrase in template.key_phrases for offset in range(*phrase)
        ]
        anchors = sorted(key_offsets, key=lambda offset: -idf[word_ids[offset]])[
            :_INDEXED_WORDS
        ]
        return cls(template, word_ids, idf[word_ids], anchors)

    def matches(
        self, index: _PositionalIndex, slop: int, min_score: float
    ) -> Iterator[tuple]:
        """Yield ``(row, notice)`` for each match."""
        rarest, *other_anchors = self.anchors
        positions = index.of_word[self.ids[rarest]]
        rows, starts = index.owners(positions), positions - rarest
        for offset in other_anchors:
            has_anchor = index.near(self.ids[offset], rows, starts + offset, slop)
            rows, starts = rows[has_anchor], starts[has_anchor]
        if not len(rows):
            return
        for first, end in self.template.key_phrases:
            shifts = [0] if first <= rarest < end else range(-slop, slop + 1)
            has_phrase = np.any(
                [self._spells(index, rows, starts + s, first, end) for s in shifts], 0
            )
            rows, starts = rows[has_phrase], starts[has_phrase]
        missing_weight = sum(
            weight * ~index.near(word_id, rows, starts + offset, slop)
            for offset, (word_id, weight) in enumerate(zip(self.ids, self.weights))
        )
        for row, start, score in zip(
            rows, starts, 1 - missing_weight / self.weights.sum()
        ):
            if score >= min_score:
                low, high = index.offsets[row : row + 2]
                span = max(start, low) - low, min(start + len(self.ids), high) - low
                yield row, (*span, self.template.name, self.template.label, score)

    def _spells(
        self,
        index: _PositionalIndex,
        rows: np.ndarray,
        starts: np.ndarray,
        first: int,
        end: int,
    ) -> np.ndarray:
        return np.all(
            [index.near(self.ids[i], rows, starts + i, 0) for i in range(first, end)], 0
        )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str]
) -> np.ndarray:
    """Compute the smoothed IDF of each word in ``vocabulary`` over all documents."""

    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros(1 + len(vocabulary))
        for chunk in slice_batches([batch]):
            index = _PositionalIndex(chunk["text"], vocabulary)
            totals += [
                chunk.num_rows,
                *[len(np.unique(index.owners(p))) for p in index.of_word],
            ]
        return totals

    totals = sum_over_batches(
        documents(docs).select("text"), count_documents, (1 + len(vocabulary),)
    )
    return 1 + np.log((1 + totals[0]) / (1 + totals[1:]))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.5,
    slop: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``notices``, sorted by starting word offset.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A notice must
    contain every key phrase of its template verbatim. Phrases and other words may be up to ``slop``
    words from their expected positions. The score is the IDF-weighted fraction of the template that
    matched, and must be at least ``min_score``. Empty texts have no notices, and duplicate rows are
    reported separately.
    """
    if not templates:
        raise ValueError("a licence scan needs at least one template")
    vocabulary = sorted({word for template in templates for word in template.words})
    word_to_id = {word: i for i, word in enumerate(vocabulary)}
    idf = inverse_document_frequencies(docs, vocabulary)
    indexed_templates = [
        _PostedTemplate.of(template, word_to_id, idf) for template in templates
    ]
    schema = arrow_schema(NOTICES_SCHEMA)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            index = _PositionalIndex(batch["text"], vocabulary)
            notices = [[] for _ in range(batch.num_rows)]
            for indexed_template in indexed_templates:
                for row, notice in indexed_template.matches(index, slop, min_score):
                    notices[row].append(notice)
            columns = [
                batch["doc_id"],
                np.diff(index.offsets),
                list(map(sorted, notices)),
            ]
            yield pa.record_batch(columns, schema=schema)

    return documents(docs).mapInArrow(scan_batches, NOTICES_SCHEMA)
