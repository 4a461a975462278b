import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stationflow.llm import exact_dedup, queries
from stationflow.llm.cuckoo_filter import CuckooFilter
from stationflow.llm.exact_dedup import DigestIndex, deduplicate, compute_digests
from tests.helpers import sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, sample_texts, table


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).digest()].append(doc_id)
    return sorted(
        (n, digest, max(ids), len(ids)) for digest, ids in groups.items() for n in ids
    )


def test_cuckoo_filter_removes_only_deleted_keys():
    retained, deleted, absent = np.random.default_rng(0).integers(
        2**64, size=(3, 12_000), dtype=np.uint64
    )
    cuckoo_filter = CuckooFilter.holding(np.concatenate([retained, deleted]))
    assert cuckoo_filter.contains(deleted).all()
    cuckoo_filter.delete(deleted)
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.contains(retained).all()
    assert (
        cuckoo_filter.contains(deleted).sum() + cuckoo_filter.contains(absent).sum()
        < 10
    )
    assert not CuckooFilter().insert(retained[:5])


def test_deduplicate_matches_brute_force(spark, either_join):
    rng = random.Random(8)
    texts = EDGE_CASE_TEXTS * 2 + ["hot"] * 1500 + ["Hot", "hot "]
    texts += [f"text {rng.randrange(2500)}" for _ in range(3000)]
    rows = [
        *zip(rng.sample(range(-5000, 5000), len(texts)), texts),
        *[(9000, "twice")] * 2,
    ]
    results, _ = deduplicate(make_corpus(spark, [*rows, (None, "hot")]))
    assert sorted_rows(results) == brute_force_dedup(rows)


def test_index_supports_inserts_deletes_resizing_and_persistence(spark, tmp_path):
    def make_digests(*rows: tuple):
        return compute_digests(make_corpus(spark, rows))

    _, index = deduplicate(make_corpus(spark, [(1, "a"), (2, "b"), (3, "b")]))
    index.delete(make_digests((0, "b"), (0, "unknown"))).save(f"{tmp_path}/index")
    reloaded = DigestIndex.load(spark, f"{tmp_path}/index")
    results, index = deduplicate(make_corpus(spark, [(-1, "a"), (-2, "b")]), reloaded)
    assert sorted_rows(results.drop("digest")) == [(-2, -2, 1), (-1, 1, 2)]

    resized = index.insert(
        make_digests(*[(n, f"new {n}") for n in range(10, 310)]), keys_per_bucket=50
    )
    assert resized.n_buckets > index.n_buckets and resized.keys().count() == 302
    matches = resized.find(make_digests((0, "a"), (0, "new 77"), (0, "unknown")))
    assert sorted_rows(matches.drop("digest")) == [(1, 2), (77, 1)]


def test_filter_false_positive_is_not_treated_as_duplicate(spark):
    # Synthetic digests that are identical in all the bytes the cuckoo filter uses.
    rows = [(n, bytes(31) + bytes([n])) for n in range(8)]
    index = DigestIndex.empty(spark).insert(
        table(spark, rows[:7], "doc_id long, digest binary")
    )
    unindexed = table(spark, rows[7:], "doc_id long, digest binary")
    assert sorted_rows(index.delete(unindexed).keys().drop("digest")) == [
        (n, 1) for n in range(7)
    ]
    assert index.find(unindexed).isEmpty()


def test_hash_collision_raises_error(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda: lit(bytes(32)).alias("digest"))
    with pytest.raises(RuntimeError, match="different texts"):
        deduplicate(make_corpus(spark, [(1, "a"), (2, "b")]))


def test_handles_empty_input(spark):
    assert deduplicate(make_corpus(spark, []))[0].isEmpty()


def test_exact_copies_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id, digest.hex())
        for doc_id, digest, keep_id, size in brute_force_dedup(
            sample_texts(sample_dir).items()
        )
    ]
    assert sorted_rows(queries.exact_copies(spark, sample_dir)) == expected
