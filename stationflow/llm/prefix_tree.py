"""A set-similarity join on a prefix tree. This code runs inside tasks, on bounded tiles.

Sets are arrays of tokens in one global order. Those of one side are stored in a trie with
compressed paths. All sets of the other side walk it together, each carrying its overlap with the
path so far, so that sets which begin alike share that work. A set leaves a subtree as soon as the
tokens that remain, on its side or in the subtree, cannot bring the overlap up to the threshold.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from stationflow.llm.batches import lengths_to_offsets, lengths_to_parent_indices

# Bounds are tested between nodes, so a longer path without branches is cut into several.
_MAX_EDGE = 256


@dataclass(frozen=True)
class TokenSets:
    """``sizes`` may exceed the lengths of ``tokens`` by tokens that no other set has."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray


@dataclass
class _Node:
    """The sets ``members`` all have the same first ``depth`` tokens, the last being ``edge``."""

    members: np.ndarray
    edge: np.ndarray
    depth: int
    most_remaining: int
    least_size: int
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    differences = np.flatnonzero(left[:length] != right[:length])
    return int(differences[0]) if len(differences) else length


def _build_trie(sets: TokenSets) -> _Node:
    tokens = sets.tokens
    order = np.array(
        sorted(range(len(tokens)), key=lambda i: tokens[i].astype(">u8").tobytes())
    )
    lengths = np.array([len(tokens[i]) for i in order])
    common = np.array(
        [_common_prefix_length(tokens[a], tokens[b]) for a, b in pairwise(order)],
        np.int64,
    )
    roots = []
    unbuilt = [(roots, 0, len(order), 0)]
    while unbuilt:
        siblings, first, end, start = unbuilt.pop()
        members = order[first:end]
        agreed = common[first : end - 1]
        depth = min(agreed.min(initial=lengths[first]), start + _MAX_EDGE)
        edge = tokens[members[0]][start:depth]
        remaining = lengths[first:end].max() - depth
        siblings.append(
            node := _Node(members, edge, depth, remaining, sets.sizes[members].min())
        )
        if remaining:
            cuts = [first, *(first + 1 + np.flatnonzero(agreed == depth)), end]
            unbuilt += [(node.children, *branch, depth) for branch in pairwise(cuts)]
    return roots[0]


class _Probes:
    """Answers for many sets at once how much of an edge they hold and how much follows it."""

    def __init__(self, sets: TokenSets):
        lengths = np.array(list(map(len, sets.tokens)))
        self._vocabulary, ranks = np.unique(
            np.concatenate(sets.tokens), return_inverse=True
        )
        self._offsets = lengths_to_offsets(lengths)
        self._ranks = lengths_to_parent_indices(lengths) << 32 | ranks
        self._holders = np.zeros(
            (len(self._vocabulary), (len(lengths) + 7) // 8), np.uint8
        )
        for probe, (first, end) in enumerate(pairwise(self._offsets)):
            self._holders[ranks[first:end], probe // 8] |= 128 >> probe % 8

    def overlaps(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        ranks = np.searchsorted(self._vocabulary, edge, "right") - 1
        holders = self._holders[ranks[self._vocabulary[ranks] == edge]]
        return np.unpackbits(holders, axis=1).sum(0, dtype=np.int16)[probes]

    def remaining(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        passed = (
            np.searchsorted(self._vocabulary, edge[-1], "right") if len(edge) else 0
        )
        return self._offsets[probes + 1] - np.searchsorted(
            self._ranks, probes << 32 | passed
        )


def find_similar_sets(
    stored: TokenSets,
    probing: TokenSets,
    threshold: Fraction,
    matters: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Each stored set with the probing ones whose Jaccard similarity reaches ``threshold``.

    Neither side, nor any set, may be empty. ``matters(members, probes)`` says which probes still
    have business with a subtree's sets, and may take earlier results into account.
    """
    index = _Probes(probing)
    part = threshold.numerator
    whole = threshold.denominator

    def reaches(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return overlaps * (part + whole) >= part * size_sums

    everyone = np.arange(len(probing.sizes))
    unvisited = [(_build_trie(stored), everyone, np.zeros_like(everyone))]
    while unvisited:
        node, probes, overlaps = unvisited.pop()
        if not (wanted := matters(node.members, probes)).any():
            continue
        probes = probes[wanted]
        overlaps = overlaps[wanted] + index.overlaps(probes, node.edge)
        at_best = overlaps + np.minimum(
            index.remaining(probes, node.edge), node.most_remaining
        )
        if not (
            alive := reaches(at_best, probing.sizes[probes] + node.least_size)
        ).any():
            continue
        probes, overlaps = probes[alive], overlaps[alive]
        unvisited += [(child, probes, overlaps) for child in node.children]
        for member in () if node.children else node.members:
            yield member, probes[
                reaches(overlaps, probing.sizes[probes] + stored.sizes[member])
            ]
