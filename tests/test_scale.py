"""Tests for large-input code paths and the structure of query plans that must scale."""

import random
from collections import Counter
from itertools import accumulate
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, when

from stationflow.cluster import MAX_FILE_WRITERS_CONF, repartition_and_group
from stationflow.jobs import serving
from stationflow.operators import evaluation, panel, rebalancing, sampling
from stationflow.operators.joins import lookup
from stationflow.operators.ordering import exact_quantiles, running_totals
from stationflow.plans import accuracy, ingestion, panels, predictions
from stationflow.plans.history import History
from stationflow.sources.tables import Table
from tests.helpers import file_mtimes, first_stage, explain_plan, sorted_rows


@pytest.mark.parametrize("single_task_rows", [40, 1_000])
def test_running_totals_are_independent_of_partitioning(spark, single_task_rows):
    rng, rows, expected = random.Random(1), [], []
    for group, size in ((None, 5), ("hot", 300), ("one", 1)):
        weights = [rng.randrange(9) for _ in range(size)]
        group_rows = [(group, -index, weight) for index, weight in enumerate(weights)]
        rows += group_rows
        expected += [
            (*row, n, sum(weights))
            for row, n in zip(group_rows, accumulate(weights), strict=True)
        ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "name string, rank int, n bigint")
    totals_df = running_totals(df, ["name"], [desc("rank")], ["n"], single_task_rows)
    actual_df = totals_df.select("name", "rank", "n", "n_so_far", "n_total")
    assert Counter(sorted_rows(actual_df)) == Counter(expected)


def test_quantiles_are_exact_with_duplicates_and_nulls(spark):
    values = [0.0] * 50 + list(
        np.random.default_rng(2).normal(size=73).round(1).tolist()
    )
    df = spark.createDataFrame(
        [(1, value) for value in [*values, None]], "key int, x double"
    )
    probabilities = {
        f"q{index}": p for index, p in enumerate((0, 0.05, 1 / 3, 0.5, 0.95, 1))
    }
    result = exact_quantiles(df, ["key"], col("x"), probabilities).first()
    assert result[1:] == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_salted_join_above_broadcast_threshold(spark, how):
    join_key = when(col("id") < 200, 1).when(col("id") < 290, col("id") % 9)
    df = spark.range(300).withColumn("key", join_key)
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, v string"
    )
    broadcast_df = lookup(df, lookup_df, ["key"], spread_by=["id"], how=how)
    salted_df = lookup(
        df, lookup_df, ["key"], spread_by=["id"], how=how, broadcast_bytes=10
    )
    assert "SortMergeJoin" not in explain_plan(
        broadcast_df
    ) and "_salt" not in explain_plan(broadcast_df)
    assert "SortMergeJoin" in explain_plan(salted_df) and "_salt" in explain_plan(
        salted_df
    )
    assert (
        sorted_rows(salted_df)
        == sorted_rows(broadcast_df)
        == sorted_rows(df.join(lookup_df, "key", how))
    )


def test_sample_has_exact_size_and_is_uniform_and_partition_independent(spark):
    df = spark.range(60_010).withColumn("target", expr("if(id < 60000, 'a', 'b')"))
    sample = sorted_rows(sampling.numbered_sample(df, 6_000, ["target"], ["id"]))
    shuffled_df = df.repartition(7).sortWithinPartitions(desc("id"))
    assert (
        sorted_rows(sampling.numbered_sample(shuffled_df, 6_000, ["target"], ["id"]))
        == sample
    )

    large_group = sample[:6_000]
    small_group = sample[6_000:]
    assert sorted(row[2] for row in large_group) == list(range(1, 6_001))
    assert [row[0] for row in small_group] == list(range(60_000, 60_010))
    assert all(
        500 < n < 700 for n in Counter(row[0] // 6_000 for row in large_group).values()
    )
    assert 5_700 < sampling.sample_rows(df, ["id"], fraction=0.1).count() < 6_300


@pytest.mark.parametrize(("n_rows", "most"), [(20_000, 800), (2_000_000, 20_000)])
def test_prefilter_preserves_sample_even_if_row_count_is_overestimated(
    spark, n_rows, most
):
    full_df = spark.range(20_000).withColumn("target", lit("a"))
    candidates_df = sampling.prefilter_sample_candidates(full_df, n_rows, 500, ["id"])
    actual, expected = (
        sorted_rows(sampling.sample_rows(df, ["id"], size=500))
        for df in (candidates_df, full_df)
    )
    assert actual == expected and candidates_df.count() <= most


def test_panel_sample_preserves_demand_and_group_proportions(
    spark, sample_dir, sample_expected
):
    sample_expected.db.register(
        "drawn", panels.sample_rows(spark, sample_dir).toArrow()
    )
    from_clause = """FROM complete_grid LEFT JOIN (SELECT *, 1 AS hit FROM drawn)
        USING (target, station_name, time_15min, demand) WHERE split = 'train'"""
    match_counts = sample_expected.query(
        f"SELECT count(hit) {from_clause} GROUP BY target"
    )
    assert match_counts.fetchall() == [(50_000,)] * 2
    for group in ("station_name", "month", "demand = 0"):
        proportion_diff = (
            "count(hit) / 50000 - count(*) / sum(count(*)) OVER (PARTITION BY target)"
        )
        diffs = sample_expected.query(
            f"SELECT {proportion_diff} {from_clause} GROUP BY target, {group}"
        )
        assert max(abs(diff) for (diff,) in diffs.fetchall()) < 0.015


def test_sampled_stations_keep_all_their_rows(spark, sample_dir):
    rows = panels.sample_stations(spark, sample_dir).collect()
    assert Counter(row.target for row in rows if row.picked) == {
        "departure": 10,
        "arrival": 10,
    }
    assert all(row.n_kept == row.n_rows * row.picked for row in rows)


def test_trip_scan_prunes_columns_and_pushes_down_time_filter(spark, sample_dir):
    plan = explain_plan(ingestion.common_stations(spark, sample_dir))
    pushed_filters, read_schema = (
        next(line for line in plan.splitlines() if line.startswith(label))
        for label in ("PushedFilters", "ReadSchema")
    )
    assert "GreaterThanOrEqual(starttimems,1703980800000)" in pushed_filters
    assert "district" not in read_schema and "delivered_on" not in read_schema


@pytest.mark.parametrize("query", [panels.model_matrix, accuracy.score_features])
def test_dense_rows_are_never_shuffled(spark, town_dir, query):
    plan_tree = explain_plan(query(spark, town_dir)).split("\n\n")[0]
    after_explode = plan_tree[: plan_tree.index("Generate")]
    assert "Exchange" not in after_explode and "Sort" not in after_explode
    assert not any(
        name in plan_tree for name in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_matrix_scan_does_not_recompute_profile_sums(spark, town_dir):
    plan = explain_plan(History(spark, town_dir).matrix())
    assert "weekly_sums" in plan and "aggregate(" not in plan


def test_audit_matrix_joins_tiers_before_explode(spark, town_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    _, matrix_df = History(session, town_dir).audited("test", tiers=True)
    plan_tree = explain_plan(matrix_df).split("\n\n")[0]
    assert (
        "demand_tier" in matrix_df.columns
        and "Exchange" not in plan_tree[: plan_tree.index("Generate")]
    )


def test_rebalancing_pushes_down_weekday_filter_and_rank_limit(spark, town_dir):
    forecaster = (
        History.of_training(spark, town_dir).production_workspace().forecaster()
    )
    friday_df = rebalancing.typical_day_scenarios(spark, [4])
    flows_df = rebalancing.predicted_flows(
        friday_df, forecaster.serving, forecaster.models
    )
    plan = explain_plan(
        rebalancing.rank_stations_by_risk(rebalancing.trajectories(flows_df), top=2)
    )
    assert "EqualTo(dayofweek,4)" in plan and "WindowGroupLimit" in plan


@pytest.mark.parametrize(("chosen", "used"), [(None, "8"), ("0", "0")])
def test_table_write_enables_concurrent_writers_unless_overridden(
    spark, tmp_path, chosen, used
):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_CONF)
    if chosen:
        session.conf.set(MAX_FILE_WRITERS_CONF, chosen)
    df = session.range(40).withColumn("part", col("id") % 10)
    table = Table(session, str(tmp_path), "id long, part long", ["part"])
    assert table.write(df) == 10 and sorted_rows(table.read()) == sorted_rows(df)
    assert session.conf.get(MAX_FILE_WRITERS_CONF) == used


def test_groups_per_partition_stay_bounded_as_input_grows(spark):
    for n_partitions in (1, 4):
        df = spark.range(0, 6_000 * n_partitions, 1, n_partitions).withColumn(
            "key", expr("id DIV 2")
        )
        counts_df = repartition_and_group(df, "key").count()
        assert sorted_rows(counts_df) == [
            (key, 2) for key in range(3_000 * n_partitions)
        ]
        assert (
            max(Counter(sorted_rows(counts_df.select(spark_partition_id()))).values())
            < 700
        )


def test_series_per_partition_stay_bounded_as_input_grows(spark):
    for n_partitions in (2, 6):
        events_df = spark.range(0, 900 * n_partitions, 1, n_partitions).selectExpr(
            "'departure' AS target",
            "'train' AS split",
            "string(id DIV 9) AS station_name",
            "int(250 - id % 9 DIV 2 * 50) AS tick",
            "double(id % 9) AS latitude",
            "0d AS longitude",
            "1L AS demand",
        )
        series_df = panel.Panel.from_demand(events_df).series
        rows = series_df.select(
            spark_partition_id().alias("task"), "latitude", "counts"
        ).collect()
        counts = ((50, 1), (100, 2), (150, 2), (200, 2), (250, 2))
        assert [(row.latitude, *row.counts) for row in rows] == [
            (8, *counts)
        ] * 100 * n_partitions
        assert max(Counter(row.task for row in rows).values()) < 100


def test_panel_scan_stage_has_no_aggregate_or_sort(spark, town_dir):
    with mock.patch.object(
        panel, "materialize", wraps=panel.materialize
    ) as materialize_spy:
        assert History(spark, town_dir).panel.spans
    scan = first_stage(*materialize_spy.call_args.args)
    assert "Generate" in scan and "Aggregate" not in scan and "Sort" not in scan


def test_observed_demand_scan_stage_has_no_aggregate(spark, town_dir):
    with mock.patch.object(evaluation, "lookup", wraps=lookup) as lookup_spy:
        accuracy.served_prediction_accuracy(spark, town_dir)
    scan = first_stage(lookup_spy.call_args.args[1])
    assert "Generate" in scan and "Aggregate" not in scan


def test_replay_cogroups_instead_of_expanding_station_forecast_pairs(spark, town_dir):
    plan = explain_plan(predictions.week_forecast_replay(spark, town_dir))
    assert "FlatMapCoGroupsInArrow" in plan and "ArrowEvalPython" not in plan


def test_gzip_export_preserves_responses_and_reduces_size(spark, town_dir):
    history = History.of_training(spark, town_dir)
    workspace = history.production_workspace()
    requests_df = history.inputs.prediction_requests()
    plain_df, gzip_df = (
        serving.answer_requests(workspace, requests_df, codec)
        for codec in (None, "gzip")
    )
    assert sorted(plain_df.toJSON().collect()) == sorted(gzip_df.toJSON().collect())
    sizes = Counter()
    for path in file_mtimes(f"{workspace.root}/runs/default/exports/answers"):
        sizes[path.suffix] += path.stat().st_size
    assert 0 < 3 * sizes[".gz"] < sizes[".json"]
