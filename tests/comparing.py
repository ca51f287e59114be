"""Helpers for comparing Spark, DuckDB and plain Python tables, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame

TABLES = (
    "outlet_lines",
    "resent_lines",
    "product_catalog",
    "inbox_files",
    "lineitem",
    "part",
)


def collect_rows(table: DataFrame | list[dict]) -> list[dict]:
    return table.toArrow().to_pylist() if isinstance(table, DataFrame) else table


def rows_by_key(table: DataFrame | list[dict], *key: str) -> dict:
    """Index rows by key (a tuple, or a scalar for one column), asserting that it is unique."""
    rows = collect_rows(table)
    result = {
        tuple(row[k] for k in key) if len(key) > 1 else row[key[0]]: row for row in rows
    }
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if metric.isDefined() else 0
        return n_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts every row read from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
                )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact, inexact = [], []
    for name, value in sorted(row.items()):
        if isinstance(value, float):
            inexact.append((name, round(value, 6)))
        elif value is not None:
            exact.append(
                (name, value.timestamp() if isinstance(value, datetime) else value)
            )
    return exact, inexact
