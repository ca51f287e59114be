"""Tests for how the price index links an item's prices across months."""

import pytest
from pytest import approx

from fullyear.analysis import prices
from fullyear.operators.lines import counted_lines
from tests.building import make_catalog_df, make_line, make_sales_df
from tests.comparing import (
    assert_same_rows,
    rows_by_key,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)


def test_price_links_avoid_buffering_all_items_in_hash_aggregate(spark):
    lines = [
        make_line(f"230{month}.gz", outlet) for month in (1, 2, 3) for outlet in (1, 2)
    ]
    plan = get_physical_plan(
        prices._compute_price_links(
            counted_lines(make_sales_df(spark, *lines), make_catalog_df(spark))
        )
    )
    assert "ObjectHashAggregate" not in plan
    assert plan.count("Sort [") == 1
    assert plan.count("Exchange hashpartitioning(outlet_id") == 1


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(prices, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(prices, "_LINES_PER_TASK", 2)


def test_partition_count_scales_with_line_count(spark, small_tasks):
    n_partitions = spark.sparkContext.defaultParallelism + 5
    lines = [make_line(outlet=outlet) for outlet in range(2 * n_partitions)]
    plan = get_physical_plan(
        prices._compute_price_links(
            counted_lines(make_sales_df(spark, *lines), make_catalog_df(spark))
        )
    )
    assert f", {n_partitions}), REPARTITION_BY_NUM" in plan


def test_hot_item_lines_are_aggregated_before_shuffle(spark, monkeypatch):
    hot_lines = [
        make_line("2301.gz"),
        make_line("2302.gz", revenue=20),
        make_line("2302.gz", units=None),
    ] * 1000
    other_lines = [
        make_line(f"230{m}.gz", n, revenue=500 * n * m) for m in (1, 2) for n in (2, 3)
    ]
    catalog_df = make_catalog_df(spark, ("1", "E"), ("1", "G"))
    counted_df = counted_lines(
        make_sales_df(spark, *hot_lines, *other_lines), catalog_df
    )
    expected = collect_rows(prices._compute_price_links(counted_df))
    monkeypatch.setattr(prices, "_SAMPLE_FRACTION", 0.1)
    monkeypatch.setattr(prices, "_HOT_ITEM_LINES", 1000)
    links_df = prices._compute_price_links(counted_df)
    assert count_shuffled_rows(links_df) < 100
    assert_same_rows(links_df, expected)


def test_price_index_counts_duplicates_and_excludes_invalid_lines(spark):
    valid_lines = [
        make_line("2301.gz"),
        make_line("2301.gz"),
        make_line("2302.gz", code="01", revenue=30),
    ]
    partial_lines = [
        make_line("2303.gz", units=None, revenue=5),
        make_line("2303.gz", revenue=None),
    ]
    unpriced_lines = [
        make_line("2304.gz", units=None),
        make_line("2305.gz", revenue=-1),
        make_line("2313.gz"),
    ]
    invalid_key_lines = [
        make_line(outlet=None),
        make_line(code=None),
        make_line("ab01.gz"),
    ]
    sales_df = make_sales_df(
        spark, *valid_lines, *partial_lines, *unpriced_lines, *invalid_key_lines
    )
    counted_df = counted_lines(sales_df, make_catalog_df(spark, ("1", "E"), ("1", "G")))
    index_by_period = rows_by_key(prices.matched_price_index(counted_df), "period")
    assert {
        period: (row["n_items"], row["revenue"], row["price_index"])
        for period, row in index_by_period.items()
    } == {
        "2301": (1, 40, approx(100)),
        "2302": (1, 60, approx(300)),
        "2303": (1, 10, approx(50)),
    }
    assert collect_rows(prices.matched_price_index(counted_df.limit(0))) == []
