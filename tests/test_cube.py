"""Test sales cube aggregation across multiple Spark tasks."""

from pyspark.sql.functions import count_distinct

from fullyear.analysis import market
from fullyear.operators.panel import panel_sums
from tests.building import make_panel_df, make_series
from tests.comparing import assert_same_rows, count_shuffled_rows


def test_cube_preaggregates_cells_before_final_shuffle(spark):
    panel = make_panel_df(
        spark,
        *(make_series(n, "E", range(1, 2 + n % 3), units=n) for n in range(3000)),
        *(make_series(n or None, "X", [2, 14], year="xx") for n in range(0, 4000, 2)),
    )
    expected = (
        panel.cube("product_class", "year", "month")
        .agg(count_distinct("outlet_id").alias("n_outlets"), *panel_sums())
        .fillna({"product_class": "ALL", "year": "ALL", "month": 0})
    )
    assert_same_rows(market.build_sales_cube(panel), expected)
    max_partial_rows = spark.sparkContext.defaultParallelism * expected.count()
    assert (
        count_shuffled_rows(market.build_sales_cube(panel))
        <= panel.count() + max_partial_rows
    )


def test_empty_panel_produces_empty_cube(spark):
    assert market.build_sales_cube(make_panel_df(spark)).isEmpty()
