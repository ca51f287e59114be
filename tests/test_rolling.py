"""Tests for the shuffle behavior and edge cases of rolling annual estimates."""

import random

from pytest import approx

from fullyear.analysis.variants import rolling_year_estimates
from fullyear.operators import ordering
from fullyear.session import GROUP_ROWS, configured
from tests.building import ALL_MONTHS, make_panel_df, make_series
from tests.comparing import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    count_shuffled_rows,
)


def test_estimates_reuse_outlet_partitioning(spark):
    series = [
        make_series(outlet, "E", ALL_MONTHS, year=y)
        for outlet in range(9)
        for y in ("22", "23")
    ]
    rolling_df = rolling_year_estimates(make_panel_df(spark, *series))
    assert count_shuffled_rows(rolling_df) == 0
    assert [row["revenue_estimate"] for row in collect_rows(rolling_df)] == approx(
        [1200] * 9 * 13
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_large_groups_use_coarse_sketch_without_changing_medians(spark, monkeypatch):
    rng = random.Random(4)
    revenues = [{m: rng.randint(1, 9999) for m in ALL_MONTHS} for _ in range(600)]
    panel_df = make_panel_df(
        spark, *(make_series(n, "E", ALL_MONTHS, 1, r) for n, r in enumerate(revenues))
    )
    panel_df = panel_df.where("outlet_id >= 10 OR month < 12")
    expected = rows_by_key(rolling_year_estimates(panel_df), "outlet_id")

    accuracies = []
    original_percentile_approx = ordering.F.percentile_approx

    def percentile_approx_spy(column, percentiles, accuracy):
        accuracies.append(accuracy)
        return original_percentile_approx(column, percentiles, accuracy)

    monkeypatch.setattr(ordering.F, "percentile_approx", percentile_approx_spy)
    with configured(spark, {GROUP_ROWS.key: 500}):
        assert_same_rows(rolling_year_estimates(panel_df), list(expected.values()))
    assert accuracies == [100, 100]
    assert [ordering.sketch_accuracy(n) for n in (0, 2500, 10**6)] == [100, 200, 1000]


def test_handles_null_keys_duplicate_rows_and_short_histories(spark):
    panel_df = make_panel_df(
        spark,
        make_series(1, "E", [*ALL_MONTHS, 13]),
        make_series(None, "E", range(1, 11)),
        make_series(2, None, ALL_MONTHS),
        make_series(3, "E", [1, 1], revenue=None),
        make_series(4, "E", ALL_MONTHS, year="ab"),
    )
    estimates = rows_by_key(rolling_year_estimates(panel_df), "outlet_id")
    assert {
        k: (row["outlet_months"], row["revenue_estimate"])
        for k, row in estimates.items()
    } == {
        1: (12, approx(1200)),
        None: (10, approx(1200)),
        2: (12, None),
        3: (1, None),
    }
    assert estimates[3]["units_observed"] == 20
    assert collect_rows(rolling_year_estimates(panel_df.where("month < 12"))) == []
    assert collect_rows(rolling_year_estimates(panel_df.limit(0))) == []
