import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql.functions import split

from stationflow.llm import queries
from stationflow.llm.decontamination import (
    WinnowingScheme,
    find_contamination,
    compute_fingerprints,
)
from tests.helpers import explain_plan, sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ALPHANUMERIC_WORD,
    make_corpus,
    random_text,
    sample_texts,
    table,
    words,
)

ITEMS = "item_id long, text string"


def brute_force_contamination(
    texts: dict, items: list[tuple], window: int = 10
) -> dict:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text, ALPHANUMERIC_WORD)
        for start in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            ngram_index[tuple(item_words[start : start + window])].add(str(item_id))
    results = {}
    for doc_id, text in texts.items():
        doc_words = words(text, ALPHANUMERIC_WORD)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(doc_words) - length + 1):
                if (ngram := tuple(doc_words[start : start + length])) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        results[doc_id] = (len(doc_words), len(hit_positions), sorted(matched_ids))
    return results


def test_matches_brute_force_for_all_item_lengths(spark, either_join):
    rng = random.Random(1)
    items = [(n, random_text(rng, n, 3000 if n < 3 else 6)) for n in range(25)]
    items += [(25, None), (26, "same " * 12), (27, "É é\u00a0İ \u212a")]
    items += [(28, items[20][1]), items[5]]
    texts = [
        *EDGE_CASE_TEXTS,
        "é é\u00a0İ k",
        *[random_text(rng, 200, 6) for _ in range(20)],
    ]
    for _, item in items[:25]:
        prefix = item.upper().replace(" ", ", ")[: rng.randrange(1, 120)]
        texts += [
            item,
            f"{random_text(rng, 7)} {item}",
            f"{item}! {random_text(rng, 9)} {prefix}",
        ]
    report = find_contamination(
        make_corpus(spark, enumerate(texts)), table(spark, items, ITEMS)
    )
    results = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in report.collect()
    }
    assert results == brute_force_contamination(dict(enumerate(texts)), items)


def test_merges_spans_and_reports_duplicate_rows_once(spark):
    row = (1, "a b c d x b c d y c d")
    docs = make_corpus(spark, [row, row, (None, "a b c"), (2, "p q r")])
    report = find_contamination(
        docs, table(spark, [(7, "a b c d"), (None, "p q r")], ITEMS), 3
    )
    assert sorted_rows(report) == [
        (1, 11, 7, [(0, 4), (5, 8)], ["7"]),
        (2, 3, 3, [(0, 3)], []),
    ]


def test_handles_empty_inputs(spark):
    without_items = find_contamination(
        make_corpus(spark, [(1, "a")]), table(spark, [], ITEMS)
    )
    assert sorted_rows(without_items) == [(1, 1, 0, [], [])]
    assert find_contamination(
        make_corpus(spark, []), table(spark, [(1, "a")], ITEMS)
    ).isEmpty()


def test_winnowing_selects_two_in_seven_ngrams_without_python_udfs(spark):
    df = table(spark, [(random_text(random.Random(2), 7000),)], "text string")
    fingerprints = compute_fingerprints(
        df.select(split("text", " ").alias("words")), [WinnowingScheme((10,))]
    )
    assert 1850 < fingerprints.count() < 2150
    assert "Python" not in explain_plan(fingerprints)


def test_benchmark_overlap_matches_brute_force_on_sample_corpus(spark, sample_dir):
    items = (
        pq.read_table(f"{sample_dir}/benchmark.parquet")
        .to_pandas()
        .itertuples(index=False)
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in brute_force_contamination(
            sample_texts(sample_dir), items
        ).items()
    ]
    assert sorted_rows(queries.benchmark_overlap(spark, sample_dir)) == sorted(expected)
    assert any(row[-1] for row in expected)
