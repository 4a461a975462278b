import random

import pytest

from stationflow.llm import queries
from stationflow.llm.license_scan import find_licenses, inverse_document_frequencies
from stationflow.llm.license_templates import TEMPLATES, Template
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ALPHANUMERIC_WORD,
    make_corpus,
    sample_texts,
    words,
)

FAMILIES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force(text: str | None) -> tuple:
    tokens = words(text, ALPHANUMERIC_WORD)
    matches = [
        (start, label)
        for phrase, label in FAMILIES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(tokens), len(matches), first, last, ",".join(labels)


def test_license_family_detection_matches_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(3)
    fragments = " ".join(FAMILIES).split() + ["CC-BY", "ALL RIGHTS", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved cc",
        "by",
        *sample_texts(sample_dir).values(),
    ]
    texts += [" ".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)]
    make_corpus(spark, enumerate(texts)).sort("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.license_report(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row[1:6] for row in report] == list(map(brute_force, texts))
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_every_template_matches_its_own_text(spark):
    docs = make_corpus(
        spark, [(n, "x y " + " ".join(t.words)) for n, t in enumerate(TEMPLATES)]
    )
    for row, template in zip(
        find_licenses(docs).sort("doc_id").collect(), TEMPLATES, strict=True
    ):
        assert (
            2,
            2 + len(template.words),
            template.name,
            template.label,
            1.0,
        ) in row.notices


def test_fuzzy_match_requires_exact_key_phrases(spark):
    texts = [
        "It is licensed under the Apache License, v 2.0",
        "Licensed under the Apache License (see the Version 2.0)",
        "Licensed under the Apache License, Version 1.1",
        "Licensed under the Apache Software License, Version 2.0",
        "Licensed under the Apache License and much later in the text comes Version 2.0",
    ]
    results = (
        find_licenses(make_corpus(spark, enumerate(texts))).sort("doc_id").collect()
    )
    assert [[n.label for n in row.notices] for row in results] == [
        ["apache-2.0"]
    ] * 2 + [[]] * 3
    assert 0.5 < results[0].notices[0].score < results[1].notices[0].score == 1


def test_idf_counts_documents_not_occurrences(spark):
    docs = make_corpus(
        spark, [(1, "rare rare rare common"), (2, "Common"), (3, "common")]
    )
    common_idf, unseen_idf, rare_idf = inverse_document_frequencies(
        docs, ["common", "never", "rare"]
    )
    assert common_idf == 1 < rare_idf < unseen_idf


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_corpus(spark, [(1, "cc by"), (1, "cc by"), (None, "cc by")])
    assert [
        (row.doc_id, len(row.notices)) for row in find_licenses(docs).collect()
    ] == [(1, 1)] * 2
    assert find_licenses(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        Template.of("bare", "bare", "no brackets here")
