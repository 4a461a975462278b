"""Compare query results against reference SQL statements run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa

from stationflow.plans import sql

TOLERANCE = 1e-8
VAL_MONTH = "2025-05"


class ExpectedResults:
    """Lazily computed results of the reference SQL over a directory of raw tables."""

    def __init__(self, data_dir: str, val_month: str = VAL_MONTH):
        self._val_month = val_month
        self.db = duckdb.connect(config={"temp_directory": ""})
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            self.db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        self._computed = set()

    def query(self, sql_text: str) -> duckdb.DuckDBPyRelation:
        for name in sql.resolve_dependencies(sql_text):
            if name not in self._computed:
                statement = sql.read_statement(name).replace(VAL_MONTH, self._val_month)
                self.db.execute(f"CREATE TABLE {name} AS {statement}")
                self._computed.add(name)
        return self.db.sql(sql_text)

    def assert_same(
        self, result: pa.Table, sql_text: str, tolerance: float = TOLERANCE
    ) -> None:
        """Assert that ``result`` matches the query's schema and rows, ignoring row order."""
        expected = self.query(sql_text)
        actual = self.db.from_arrow(result)
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        assert len(actual) == len(expected)

        double_cols = [
            f'"{name}"'
            for name, dtype in zip(actual.columns, actual.types)
            if str(dtype) == "DOUBLE"
        ]
        exact_cols = [
            f'"{name}"' for name in actual.columns if f'"{name}"' not in double_cols
        ]
        order_by = ", ".join(exact_cols + double_cols)
        predicates = [f"a.{name} IS DISTINCT FROM b.{name}" for name in exact_cols] + [
            f"(a.{name} IS DISTINCT FROM b.{name} AND"
            f" (abs(a.{name} - b.{name}) / greatest(1, abs(b.{name})) <= {tolerance}) IS NOT TRUE)"
            for name in double_cols
        ]
        actual.order(order_by).create_view("got")
        expected.order(order_by).create_view("wanted")
        mismatches = self.db.sql(
            f"SELECT a, b FROM got a POSITIONAL JOIN wanted b WHERE {' OR '.join(predicates)} LIMIT 3"
        ).fetchall()
        assert not mismatches, mismatches
