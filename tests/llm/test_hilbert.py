"""Tests for Hilbert curve indexing, shard assignment and shard pruning."""

import random
from collections import Counter
from datetime import date
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, repeat

from fullyear.llm.hilbert import (
    curve_index,
    assign_hilbert_shards,
    read_bounding_box,
    write_shards,
)
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.samples import with_conflicting_columns


def assert_balanced_contiguous_shards(rows: list[dict], n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    sizes = [sum(row["shard"] == shard for row in rows) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row["slot"] for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(rows))


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_curve_visits_every_cell_in_unit_steps(spark, n_dimensions, bits):
    cells = [(list(cell),) for cell in product(range(1 << bits), repeat=n_dimensions)]
    index_col = curve_index([col("cell")[axis] for axis in range(n_dimensions)], bits)
    grid_df = make_df(spark, cells, "cell array<int>").withColumn(
        "curve_index", index_col
    )
    sorted_rows = collect_rows(grid_df.sort("curve_index"))
    assert [row["curve_index"] for row in sorted_rows] == list(range(len(cells)))
    for previous, current in pairwise(sorted_rows):
        assert sum(abs(a - b) for a, b in zip(previous["cell"], current["cell"])) == 1


def test_range_filter_on_any_dimension_prunes_shards(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, rng.lognormvariate(0, 3), f"site/{n % 900:03}") for n in range(4000)]
    df = make_df(spark, rows, "id int, weight double, url string")
    sharded_df = assign_hilbert_shards(df, ["weight", "url"], 32, ["id"])
    assert_balanced_contiguous_shards(collect_rows(sharded_df), 32)
    write_shards(sharded_df, ["weight", "url"], str(tmp_path))
    for col_index, name, low, high in [
        (1, "weight", 1.5, 2.0),
        (2, "url", "site/120", "site/160"),
    ]:
        actual = (
            read_bounding_box(spark, str(tmp_path), {name: (low, high)})
            .select("id", "shard")
            .collect()
        )
        assert {row.id for row in actual} == {
            row[0] for row in rows if low <= row[col_index] <= high
        }
        assert len({row.shard for row in actual}) <= 10


def test_assigns_edge_case_and_skewed_rows_to_balanced_shards(spark):
    rows = [(n, "hot", 1.0, None, date(2024, 1, 1)) for n in range(60)]
    rows += [(None,) * 5] * 3 + [(7, "", float("nan"), None, date(1999, 1, 1))] * 2
    df = make_df(spark, rows, "id int, `a.b` string, x0 double, count int, axis date")
    dimensions = df.columns[1:]
    conflicting_df = with_conflicting_columns(df, ["shard", "row", "cells", "position"])
    sharded = collect_rows(assign_hilbert_shards(conflicting_df, dimensions, 8, ["id"]))
    assert_balanced_contiguous_shards(sharded, 8)
    assert Counter(row["id"] for row in sharded) == Counter(row[0] for row in rows)
    assert {(row["row"], row["position"]) for row in sharded} == {("row", "position")}


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    df = spark.range(n_rows).withColumn("text", repeat(col("id").cast("string"), 10**6))
    sharded = collect_rows(assign_hilbert_shards(df, ["id", "id", "id"], 8))
    assert len(sharded) == n_rows
    assert_balanced_contiguous_shards(sharded, 8)
