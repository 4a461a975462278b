import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm import queries
from stationflow.llm.components import connected_components
from stationflow.llm.jaccard_join import JaccardJoin
from stationflow.llm.prefix_tree import TokenSets, find_similar_sets
from tests.helpers import sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    sample_texts,
    table,
    words,
)

# One side of a join: pairs of (token set, number of additional tokens unique to that set).
SIDES = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 1)), min_size=1
)


def shingles(text: str | None, width: int) -> set:
    tokens = words(text)
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, 1) if tokens else 0)
    }


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_jaccard_join(
    texts: dict, width: int, percent: int
) -> tuple[set, list[tuple]]:
    sets = {doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())}
    links = {
        (a, b)
        for a, b in combinations(sets, 2)
        if is_similar(sets[a], sets[b], percent)
    }
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in links:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return links, [
        (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets
    ]


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, vocab_size: int
) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = random_text(
            rng, rng.randrange(3), vocab_size
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts():
    """Exact duplicates, a long chain of small edits, and near-duplicate clusters around the thresholds."""
    rng = random.Random(10)
    corpus = EDGE_CASE_TEXTS * 2 + ["A b", "a  B", "a b c", "same " * 5]
    chain = [random_text(rng, 90)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1, 3000))
    for n_words, vocab_size in [(60, 5), (120, 5), (120, 10**9), (700, 5)]:
        base, edit_limit = random_text(rng, n_words), n_words // 30
        corpus += [
            apply_random_edits(rng, base, rng.randrange(edit_limit), vocab_size)
            for _ in range(50)
        ]
    corpus += chain + [random_text(rng, rng.randrange(40), 3) for _ in range(40)]
    return dict(zip(rng.sample(range(-1000, 1000), len(corpus)), corpus))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(SIDES, SIDES, st.sampled_from([30, 50, 80, 100]))
def test_prefix_tree_search_matches_brute_force(build_side, probe_side, percent):
    def to_token_sets(sets: list) -> TokenSets:
        return TokenSets(
            [np.array(sorted(s)) for s, _ in sets],
            np.array([len(s) + n for s, n in sets]),
        )

    matches = find_similar_sets(
        to_token_sets(build_side),
        to_token_sets(probe_side),
        Fraction(percent, 100),
        lambda _, p: p >= 0,
    )
    assert sorted((a, b) for a, probes in matches for b in probes) == [
        (a, b)
        for a, (left, n_left_unique) in enumerate(build_side)
        for b, (right, n_right_unique) in enumerate(probe_side)
        if is_similar(
            left | {*[-1] * n_left_unique}, right | {*[-2] * n_right_unique}, percent
        )
    ]


@pytest.mark.parametrize("width, percent, sets_per_chunk", [(3, 90, 512), (5, 80, 6)])
def test_links_and_components_match_brute_force(
    spark, texts, width, percent, sets_per_chunk
):
    join = JaccardJoin.of(
        make_corpus(spark, texts.items()), width, percent / 100, sets_per_chunk
    )
    links, components = brute_force_jaccard_join(texts, width, percent)
    assert sorted_rows(join.components()) == components

    class_ids = {row.doc_id: row.class_id for row in join.members.collect()}
    class_links = set(map(frozenset, sorted_rows(join.links())))
    assert links == {
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if class_ids[a] == class_ids[b]
        or frozenset([class_ids[a], class_ids[b]]) in class_links
    }


@pytest.mark.parametrize("either_join", ["shuffled"], indirect=True)
def test_shuffle_join_with_small_chunks_matches_brute_force(spark, texts, either_join):
    join = JaccardJoin.of(make_corpus(spark, texts.items()), 3, 0.9, sets_per_chunk=8)
    assert sorted_rows(join.components()) == brute_force_jaccard_join(texts, 3, 90)[1]


def test_threshold_is_inclusive_and_duplicate_rows_are_preserved(spark):
    nine_words, ten_words = (" ".join(map(str, range(n))) for n in (9, 10))
    rows = [
        (1, ten_words),
        (2, nine_words),
        (2, nine_words),
        (3, f"{nine_words} x y"),
        (None, ten_words),
    ]
    components = JaccardJoin.of(
        make_corpus(spark, rows), width=1, threshold=0.9
    ).components()
    assert sorted_rows(components) == [(1, 10, 1), (2, 9, 1), (2, 9, 1), (3, 11, 3)]
    assert JaccardJoin.of(make_corpus(spark, [])).components().isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(11).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *[(500, n) for n in range(200, 400)], (900, 900)]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 400), 500]
    ]
    assert (
        sorted_rows(connected_components(table(spark, edges, "a long, b long")))
        == expected
    )


def test_near_duplicate_report_on_sample_corpus(spark, sample_dir):
    links, components = brute_force_jaccard_join(sample_texts(sample_dir), 3, 90)
    assert (
        links and sorted_rows(queries.near_copy_groups(spark, sample_dir)) == components
    )
