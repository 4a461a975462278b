from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest

from stationflow import cluster
from stationflow.cluster import create_local_df
from stationflow.jobs.repair import repair_ranges
from stationflow.schemas import MissingColumnsError
from stationflow.sources.journal import Journal
from stationflow.sources.tables import NotStoredError, Table
from tests.helpers import file_mtimes, sorted_rows, stopping
from tests.made_up import at

SCHEMA = "name string, time timestamp_ntz, value double, part string"
# Synthetic names that expose misconfigured CSV options.
EDGE_CASE_NAMES = [
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "a\r",
    "#a",
]
EDGE_CASE_NAMES += [
    "null",
    "NULL",
    "\\N",
    "\ufeffa",
    "a\x00b",
    "\x00",
    "🚲" * 400,
    "name",
    "\ta\t",
]


def parts(spark, **values):
    return create_local_df(
        spark, [{"part": k, "value": v} for k, v in values.items()], SCHEMA
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_values(spark, workspace, file_format):
    times = [at("2024-03-10 02:15"), at("2024-10-06 02:30"), at("1700-01-01"), None]
    values = [0.1 + 0.2, -1e-300, None]
    rows = [
        (name, times[i % 4], values[i % 3], "p")
        for i, name in enumerate(EDGE_CASE_NAMES)
    ]
    table = workspace.table("t", SCHEMA, ["part"], file_format)
    table.write(spark.createDataFrame(rows, SCHEMA))
    assert sorted_rows(table.read()) == sorted(rows)


def test_write_replaces_only_target_partitions_without_modifying_files(
    spark, workspace
):
    table = workspace.table("t", SCHEMA, ["part"])
    table.write(parts(spark, a=1.0, b=2.0, c=3.0))
    mtimes_before = file_mtimes(table.folder)
    table.write(parts(spark, a=9.0), [("a",), ("b",)])
    assert sorted_rows(table.read().select("part", "value")) == [("a", 9.0), ("c", 3.0)]
    assert table.missing([("b",), ("d",)]) == [("d",)]
    assert mtimes_before.items() <= file_mtimes(table.folder).items()
    with pytest.raises(NotStoredError, match="part=d"):
        table.read([("d",)])
    with pytest.raises(ValueError, match="part=c"):
        table.write(parts(spark, c=0.0), [("a",)])
    with pytest.raises(MissingColumnsError, match="newer"):
        replace(table, schema=f"{SCHEMA}, newer int").read()


def test_uncommitted_write_is_not_visible(spark, workspace):
    table = workspace.table("t", SCHEMA)
    with stopping(Journal, "append"):
        table.write(parts(spark, a=1.0))
    assert file_mtimes(table.folder) and not table.exists()
    table.write(parts(spark, b=2.0))
    assert sorted_rows(table.read().select("part")) == [("b",)]


def test_repair_supports_dry_run_copy_and_atomic_overwrite(spark, workspace):
    schema = "target string, split string, time_15min timestamp_ntz, demand bigint"
    times = map(
        at, ("2025-04-30 23:45", "2025-05-01", "2025-05-31 23:45", "2025-06-01")
    )
    rows = [("arrival", "val", time, 2**power) for power, time in enumerate(times)]
    table, copy = (
        workspace.table(name, schema, ["target", "split"]) for name in ("t", "copy")
    )
    table.write(spark.createDataFrame(rows, schema))
    mtimes_before = file_mtimes(workspace.root)

    report = sorted_rows(repair_ranges(table))
    assert report[2] == ("arrival", "val", 4, 2, 6, rows[1][2], rows[2][2])
    assert report[3] == ("departure", "test", 0, 0, 0, None, None)
    assert len(report) == 6 and file_mtimes(workspace.root) == mtimes_before

    repair_ranges(table, into=copy)
    with stopping(Journal, "append"):
        repair_ranges(table, into=table)
    assert (sorted_rows(table.read()), sorted_rows(copy.read())) == (rows, rows[1:3])
    assert sorted_rows(repair_ranges(table, into=table)) == report
    assert sorted_rows(table.read()) == rows[1:3]


def test_intermediate_results_use_shared_dir(spark):
    shared_dir = spark.conf.get(cluster.CHECKPOINT_DIR_CONF)
    assert cluster.materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert cluster.new_scratch_path(spark, "any").startswith(shared_dir)


def test_shared_dir_is_required_except_in_local_mode():
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    with pytest.raises(RuntimeError, match=cluster.CHECKPOINT_DIR_CONF):
        cluster.get_shared_dir(session)
    session.sparkContext.master = "local[2]"
    assert Path(cluster.get_shared_dir(session)).is_dir()


def test_full_year_of_repeated_timestamps_is_dictionary_encoded(spark, tmp_path):
    n_times, n_rows = 35_136, 20 * 35_136
    df = spark.range(0, n_rows, 1, 1).selectExpr(f"xxhash64(id % {n_times}) AS time")
    table = Table(spark, str(tmp_path), "time bigint")
    table.write(df)
    assert table.read().count() == n_rows
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("part-*.parquet"))
        < 3 * n_rows
    )
