"""Shared test helpers."""

import io
import json
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from stationflow.cli import main
from stationflow.jobs.workspace import Workspace


def run_command(workspace: Workspace, *args: str) -> None:
    main([*args, "--workspace", workspace.root, "--run-id", workspace.run_id])


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_json_lines(folder: str) -> list[dict]:
    files = Path(folder).rglob("part-*.json")
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def first_stage(df: DataFrame) -> str:
    """Return the operators between the plan's only Parquet scan and the first shuffle after it."""
    tree = explain_plan(df).split("\n\n")[0]
    return tree[: tree.index("Scan parquet")].rpartition("Exchange")[2]


@contextmanager
def stopping(owner: object, name: str) -> Iterator[None]:
    """Inject a failure into ``owner.name`` and assert that the enclosed job fails with it."""
    patcher = mock.patch.object(
        owner, name, side_effect=RuntimeError("stopped by the test")
    )
    with patcher, pytest.raises(Exception, match="stopped by the test"):
        yield
