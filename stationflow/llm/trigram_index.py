"""Prefilter a regex search to the texts that contain the trigrams required for a match.

Based on Cox (2012). Trigrams are three bytes of UTF-8 with A to Z lowercased, so one index
supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from stationflow.llm.batches import to_utf8_buffer

_MAX_SPELLINGS = 32
_MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR over ``parts``, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *[{p} if isinstance(p, bytes) else p.trigrams() for p in self.parts]
        )


MATCH_ALL = Query(True, frozenset())

# Result of analyzing a subpattern: its exact set of matches, or a query that every match satisfies.
type _Known = set[str] | Query


def _all_of(parts: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _as_query(known: _Known) -> Query:
    if isinstance(known, Query):
        return known
    literals = {literal.encode().lower() for literal in known}
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in literals)


def _analyze_sequence(nodes: Iterable[tuple]) -> _Known:
    required, literals = [], {""}
    for result in (_analyze_node(*node) for node in nodes):
        if isinstance(result, Query):
            required, literals = [*required, _as_query(literals), result], {""}
        elif len(literals) * len(result) > _MAX_SPELLINGS:
            required, literals = [*required, _as_query(literals)], result
        else:
            literals = {left + right for left in literals for right in result}
    return _all_of([*required, _as_query(literals)]) if required else literals


def _analyze_alternation(branches: list[_Known]) -> _Known:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_node(opcode, args) -> _Known:
    match opcode, args:
        case syntax.LITERAL, code:
            return {chr(code)}
        case syntax.RANGE, (low, high) if high - low < _MAX_CLASS_SIZE:
            return set(map(chr, range(low, high + 1)))
        case syntax.IN, members if len(members) <= _MAX_CLASS_SIZE:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _analyze_sequence(subpattern)
        case ((syntax.MAX_REPEAT | syntax.MIN_REPEAT), (0, 1, subpattern)):
            return _analyze_alternation([{""}, _analyze_sequence(subpattern)])
        case ((syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_repeats, _, subpattern)):
            return _as_query(_analyze_sequence(list(subpattern) * min(min_repeats, 3)))
        case ((syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _):
            return {""}
    return MATCH_ALL


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that ``pattern`` matches under ``re.ASCII``.

    In the worst case, the query matches all texts.
    """
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


@dataclass(frozen=True)
class Segment:
    """An inverted index over a batch of texts, with each trigram's postings stored as a bitmap."""

    n_texts: int
    postings: dict[bytes, np.ndarray]

    def candidates(self, query: Query | bytes) -> np.ndarray:
        if isinstance(query, bytes):
            return self.postings[query]
        mask = np.full(self.n_texts, query.needs_all)
        combine = np.logical_and if query.needs_all else np.logical_or
        for part in query.parts:
            combine(mask, self.candidates(part), out=mask)
        return mask


class Indexer:
    """Builds index segments with postings for only the trigrams used in ``queries``."""

    def __init__(self, queries: Sequence[Query]):
        self._trigrams = sorted(set().union(*[query.trigrams() for query in queries]))
        self._slots = np.zeros(1 << 24, np.min_scalar_type(len(self._trigrams)))
        for slot, trigram in enumerate(self._trigrams, 1):
            self._slots[int.from_bytes(trigram)] = slot

    def segment(self, texts: pa.Array) -> Segment:
        data, offsets = to_utf8_buffer(texts)
        codes = np.frombuffer(data.lower(), np.uint8).astype(np.int32)
        slots = self._slots[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
        positions = np.flatnonzero(slots)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + 3 <= offsets[text_indices + 1]
        postings = np.zeros((len(self._trigrams), len(texts)), bool)
        postings[slots[positions[in_bounds]] - 1, text_indices[in_bounds]] = True
        return Segment(len(texts), dict(zip(self._trigrams, postings)))
