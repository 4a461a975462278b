import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from stationflow.llm import cube_method, queries
from stationflow.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.helpers import sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, words


def redistribute_capped_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = weights.keys() - capped.keys()
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        if not (
            over_cap := [
                name for name in uncapped if scale * weights[name] > 3 * sizes[name]
            ]
        ):
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= {name: 3 * sizes[name] for name in over_cap}


@pytest.mark.parametrize(
    "sizes", [np.arange(40.0) ** 2, np.ones(40), np.repeat([0.0, 9.0], 20)]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng = np.random.default_rng(0)
    probabilities = np.linspace(0.05, 0.95, 40)
    outcomes = []
    for _ in range(600):
        after_flight = cube_method.run_flight_phase(probabilities, sizes, rng, 20)
        after_flight = cube_method.finish_flight_phase(after_flight, sizes, rng)
        outcomes.append(after_flight)
        selected = cube_method.run_landing_phase(after_flight, sizes, rng)
        assert (
            set(selected) == {0, 1}
            and abs(selected.sum() - probabilities.sum()) <= 1.001
        )
        assert abs((selected - probabilities) @ sizes) <= sizes.max() / 2
        assert (
            len(cube_method.undecided_indices(after_flight))
            <= cube_method.LANDING_UNITS
        )
        assert (after_flight.sum(), after_flight @ sizes) == pytest.approx(
            (probabilities.sum(), probabilities @ sizes)
        )
    assert np.mean(outcomes, axis=0) == pytest.approx(probabilities, abs=0.08)


@pytest.mark.parametrize(
    ("chance", "outcomes"), [(0.2, {0}), (0.5, {0, 1}), (0.8, {1})]
)
def test_oversized_unit_is_sampled_only_if_other_units_can_compensate(chance, outcomes):
    sizes = np.array([2.0] * 30 + [40])
    rng = np.random.default_rng(0)
    draws = [
        cube_method.sample_oversized_units(np.full(31, chance), sizes, rng, 10)
        for _ in range(9)
    ]
    assert {draw[-1] for draw in draws} == outcomes
    assert np.array(draws) @ sizes == pytest.approx(100 * chance)


def test_sources_meet_word_and_document_targets(spark, either_join):
    rng = random.Random(7)
    sources = (
        ["hot"] * 4000 + ["Z", "a", "é", "\uff5e", "😀", "", None] * 150 + ["tiny"] * 3
    )
    rows = [
        (n, "w " * int(300 ** rng.random()), source) for n, source in enumerate(sources)
    ]
    rows += [(-1 - n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    rows.append((-99, "", "wordless"))
    docs = make_corpus(spark, rows)
    plan = plan_mix(docs, cyclic_weights(5, 2, 1), block_size=512).collect()
    assert {row.doc_id: row.size for row in plan} == {
        n: len(words(text)) for n, text, _ in rows
    }
    assert {row.copies for row in plan} <= {0, 1, 2, 3}

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    for source, target in redistribute_capped_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.005
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / max(sizes[source], 1)
            )
            < 2
        )

    repartitioned_plan = plan_mix(
        docs.repartition(5), cyclic_weights(5, 2, 1), block_size=512
    )
    assert Counter(repartitioned_plan.collect()) == Counter(plan)


def test_apply_mix_replicates_whole_rows(spark):
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (2, EDGE_CASE_TEXTS[-1], "off"),
        (None, "a", "up"),
    ]
    docs = make_corpus(spark, rows)
    mixed = apply_mix(docs, plan_mix(docs, named_weights({"up": 1})))
    assert mixed.columns == docs.columns
    assert [row[:3] for row in mixed.collect()] == [rows[0]] * 6
    assert plan_mix(make_corpus(spark, []), cyclic_weights(1)).isEmpty()


def test_source_mix_report_on_sample_corpus(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir).toPandas()
    assert report.doc_id.is_unique and (report.taken <= 3 * report["size"]).all()
    assert report.taken.sum() == pytest.approx(report["size"].sum(), rel=0.05)
