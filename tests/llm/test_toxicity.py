"""The abusive texts in these tests are synthetic, as is the slang that starts with "grak"."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import queries
from stationflow.llm.label_model import LabelModel
from stationflow.llm.toxicity import score_toxicity
from stationflow.llm.toxicity_voters import Cues, choose_voters
from tests.helpers import sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, random_text, table

LABELS = "doc_id long, toxic int"
INSULTS = ["idiot", "Moron", "scum!", "pathetic", "vile", "jerk"]


@pytest.fixture(scope="module")
def rows():
    """Documents where every tenth has insults from the lexicon and the next has out-of-lexicon slang."""
    rng, corpus = random.Random(12), []
    for doc_id in range(900):
        tokens = random_text(rng, int(20 * 30 ** rng.random())).split()
        toxic_terms = [
            rng.sample(INSULTS, 3),
            [f"grak{doc_id}x{n}" for n in range(3)],
            *[[]] * 8,
        ]
        corpus.append((doc_id, " ".join(tokens + toxic_terms[doc_id % 10])))
    return corpus


def rejected_doc_ids(scores) -> set[int]:
    return {
        row.doc_id
        for row in scores.collect()
        if row.score >= queries.TOXICITY_THRESHOLD
    }


def test_label_model_does_not_double_count_correlated_voters(spark):
    rng = np.random.default_rng(0)
    rates = np.array([[0.05] * 3 + [0.2], [0.8] * 3 + [0.5]])
    y_true = (rng.random(20_000) < 0.3).astype(int)
    votes = (rng.random((len(y_true), 4)) < rates[y_true]).astype(int)[
        :, [0, 1, 2, 3, 3, 3]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    pattern_counts = [
        (np.flatnonzero(p).tolist(), None, int(n)) for p, n in zip(patterns, counts)
    ]
    model = LabelModel.fit(
        table(spark, pattern_counts, "votes array<int>, label int, count long"), 6
    )

    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.precision == pytest.approx(y_true @ votes / votes.sum(0), abs=0.04)
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert p_correlated < 0.1 and p_independent > 0.85


def test_classifies_unlabelled_documents_and_learns_slang(spark, rows):
    labels = [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(300)]
    labels += [(0, 0), (5, None), (6, 7), (None, 1), (10**6, 1)]
    edge_cases = [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    toxic_suffix_row = (2000, EDGE_CASE_TEXTS[-1] + " ".join(INSULTS[:3]))
    docs = make_corpus(
        spark, [*rows, rows[0], *edge_cases, toxic_suffix_row, (None, "idiot")]
    )
    scores, model = score_toxicity(docs, table(spark, labels, LABELS), max_labelled=250)

    assert rejected_doc_ids(scores) == {
        doc_id for doc_id, _ in rows if doc_id % 10 < 2
    } | {2000}
    assert any("gra" in voter.name for voter in model.voters)
    results = sorted_rows(scores)
    assert len(results) == len(rows) + len(edge_cases) + 2 and all(
        0 < score < 1 for _, score in results
    )
    assert (
        model.score(make_corpus(spark, [(77, rows[1][1])])).first().score
        == dict(results)[1]
    )


@pytest.mark.parametrize("ending", ["", " page{}"], ids=["exact", "near"])
def test_detects_slang_despite_many_labelled_duplicates(spark, rows, ending):
    rng = random.Random(3)
    rare_text = " ".join("".join(rng.choices("bcdfhjklmn", k=9)) for _ in range(800))
    toxic = f"{random_text(rng, 300)} {rare_text} idiot scum"
    clean = f"{random_text(rng, 1000)} grakle"
    duplicates = [
        (n, (clean, toxic)[n % 2] + ending.format(n)) for n in range(1000, 5000)
    ]
    labels = [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(300)]
    labels += [(doc_id, doc_id % 2) for doc_id, _ in duplicates]
    harmless_quote = (5000, rare_text[:500])
    docs = make_corpus(spark, [*rows, *duplicates, harmless_quote])
    scores, model = score_toxicity(docs, table(spark, labels, LABELS))

    toxic_ids = {doc_id for doc_id, _ in rows if doc_id % 10 < 2}
    assert rejected_doc_ids(scores) == toxic_ids | set(range(1001, 5000, 2))
    assert "grak" in model.cues.stems
    assert not {word[:4] for word in rare_text.split()} & set(model.cues.stems)


def test_every_significant_stem_is_kept(spark):
    rng = random.Random(4)
    slang = [f"grak{n}" for n in range(5000)]
    texts = [" ".join(rng.sample(slang, len(slang))) for _ in range(20)]
    texts += [random_text(rng, 4000, 10**6) for _ in range(100)]
    labels = table(spark, [(doc_id, int(doc_id < 20)) for doc_id in range(120)], LABELS)
    _, model = score_toxicity(make_corpus(spark, enumerate(texts)), labels)
    assert {f"{word} " for word in slang} <= set(model.cues.stems)


def test_drops_lexicon_word_contradicted_by_labels():
    cues = Cues.including([])
    texts = ["garbage day"] * 5 + ["vile garbage"]
    n_words, matched_cues = cues.found_in(pa.array(texts))
    sample = pa.table(
        {"label": [0] * 5 + [1], "n_words": n_words, "cues": matched_cues}
    )
    names = (*cues.patterns, *cues.stems)
    selected_cues = {
        names[cue] for voter in choose_voters(cues, sample, 5) for cue in voter.cues
    }
    assert set(names) - selected_cues == {"garbage "}


def test_trains_on_predefined_voters_without_labels(spark, rows):
    scores, _ = score_toxicity(make_corpus(spark, rows), table(spark, [], LABELS))
    assert rejected_doc_ids(scores) == set(range(0, 900, 10))


def test_handles_clean_and_empty_corpora(spark):
    labels = table(spark, [(1, 0), (2, 0)], LABELS)
    assert not rejected_doc_ids(
        score_toxicity(make_corpus(spark, [(1, "a"), (2, None)]), labels)[0]
    )
    assert score_toxicity(make_corpus(spark, []), labels)[0].isEmpty()


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(queries.in_fold(3, 1).cast("int"))
    )
    report = sorted_rows(queries.toxicity_scores(spark, sample_dir))
    assert np.allclose(
        report, sorted_rows(queries.toxicity_verdicts(docs, flipped)), atol=1e-3
    )
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in report)
