"""Test estimation with hand-calculated examples and property-based tests on random panels."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pytest import approx

from fullyear import Settings, build_panel, estimate
from fullyear.operators.estimates import (
    annualize,
    attach_profile,
    reattach_measures,
    series_summary,
)
from fullyear.operators.lines import period_sales
from fullyear.operators.panel import consolidate_panel, union_batches
from fullyear.operators.series import outlet_coverage_window
from fullyear.schemas import PANEL_KEY, PROFILE_KEY, SERIES_KEY
from tests import brute_force
from tests.building import (
    ALL_MONTHS,
    make_catalog_df,
    make_line,
    make_lines_df,
    make_panel_df,
    make_sales_df,
    make_series,
)
from tests.comparing import assert_same_rows, rows_by_key, collect_rows


def make_monthly_values(default, **overrides):
    return dict.fromkeys(ALL_MONTHS, default) | {
        int(name[1:]): v for name, v in overrides.items()
    }


CLASS_E_SERIES = [
    make_series(1, "E", ALL_MONTHS, make_monthly_values(9, m1=21)),
    make_series(2, "E", ALL_MONTHS, make_monthly_values(9, m2=21)),
    make_series(3, "E", ALL_MONTHS, 10),
    make_series(4, "E", range(3, 13), 9),
    make_series(5, "E", range(4, 13), 9),
    make_series(6, "E", range(1, 10), 10),
]
SINGLE_MONTH_SERIES = make_series(6, "X", [10], 7)
EXAMPLE_SERIES = [
    *CLASS_E_SERIES,
    make_series(1, "X", ALL_MONTHS, 5),
    make_series(2, "X", ALL_MONTHS, make_monthly_values(4, m10=16)),
    SINGLE_MONTH_SERIES,
]


def compute_estimates(spark, *all_series):
    return rows_by_key(
        estimate(make_panel_df(spark, *all_series)).estimates, *SERIES_KEY
    )


def units(row):
    return (
        row["outlet_months"],
        row["units_observed"],
        row["units_weight"],
        row["units_estimate"],
    )


def test_profile_and_estimates_match_hand_calculated_values(spark, any_size):
    run = estimate(make_panel_df(spark, *EXAMPLE_SERIES))
    profile = rows_by_key(run.profile, *PROFILE_KEY)
    assert [profile["E", m]["units_index"] for m in ALL_MONTHS] == approx(
        [12 / 11] * 2 + [10.8 / 11] * 10
    )
    assert [profile["X", m]["units_index"] for m in ALL_MONTHS] == approx(
        [0.9] * 9 + [2.1, 0.9, 0.9]
    )
    assert [row["revenue_index"] for row in profile.values()] == approx([1] * 24)

    result = rows_by_key(run.estimates, *SERIES_KEY)
    assert units(result[1, "E"]) == approx((12, 120, 12, 120))
    assert units(result[4, "E"]) == approx((10, 90, 9.818182, 110))
    assert units(result[5, "E"]) == approx((9, 81, 8.836364, None))
    assert units(result[6, "E"]) == approx((10, 90, 9.054545, 119.2771))
    assert units(result[6, "X"]) == approx((10, 7, 2.1, 40))
    assert result[6, "X"]["revenue_estimate"] == approx(1200)


def test_thirteenth_period_adds_sales_but_no_weight(spark):
    result = compute_estimates(
        spark, *EXAMPLE_SERIES, make_series(8, "E", range(1, 14), 10)
    )
    assert units(result[8, "E"]) == approx((13, 130, 12, 130))


def test_zero_revenue_series_is_excluded_from_both_medians(spark):
    result = compute_estimates(
        spark, *EXAMPLE_SERIES, make_series(9, "E", ALL_MONTHS, 10, revenue=0)
    )
    assert result[4, "E"]["units_estimate"] == approx(110)
    assert result[9, "E"]["units_estimate"] == approx(120)
    assert result[9, "E"]["revenue_estimate"] == 0


def test_class_without_complete_series_has_null_estimate(spark):
    assert units(
        compute_estimates(spark, *CLASS_E_SERIES, SINGLE_MONTH_SERIES)[6, "X"]
    ) == (10, 7, 0, None)


@pytest.mark.parametrize(
    ("match_year", "expected"),
    [(True, (108, 10.8, 120)), (False, (135, 12.763636, 126.9231))],
)
def test_same_month_in_two_years(spark, match_year, expected):
    two_year_series = make_series(7, "E", range(3, 13), 9) + make_series(
        7, "E", [3], 18, year="24"
    )
    run = estimate(make_panel_df(spark, *EXAMPLE_SERIES, two_year_series))
    weighted = outlet_coverage_window(attach_profile(run.panel, run.profile))
    summary = series_summary(reattach_measures(weighted, match_year))
    row = rows_by_key(annualize(summary), *SERIES_KEY)[7, "E"]
    assert (row["units"], row["units_weight"], row["units_estimate"]) == approx(
        expected
    )
    assert units(rows_by_key(run.estimates, *SERIES_KEY)[7, "E"]) == approx(
        (10, 108, 10.8, 120)
    )


def test_build_panel_filters_and_aggregates_lines(spark):
    catalog = make_catalog_df(
        spark, ("000123", "G"), ("2", "X"), ("2", "X"), ("3", "P"), (None, "E")
    )
    sales = make_sales_df(
        spark,
        *(
            make_line(outlet=1, code="123", source=s)
            for s in ("tx", "pos_tx", "TX", "est", None)
        ),
        make_line("2301_b.gz", outlet=1, code="0123"),
        *(make_line(outlet=2, code=code) for code in ("2", "3", "4", None)),
        make_line(outlet=None, code="2"),
        make_line(outlet=3, code="123", units=None, revenue=None),
        *(
            make_line(outlet=4, code="123", units=sign, revenue=sign)
            for sign in (1, -1)
        ),
    )
    panel = rows_by_key(build_panel(sales, catalog), *SERIES_KEY)
    assert {key: (row["n_lines"], row["units"]) for key, row in panel.items()} == {
        (1, "E"): (3, 3),
        (2, "X"): (2, 2),
        (3, "E"): (1, 0),
        (4, "E"): (2, 0),
    }


def test_estimate_respects_custom_settings(spark):
    quarterly_settings = Settings(
        {"P": "care"}, "^(pos|web)$", max_period=4, season_length=4, min_months=3
    )
    lines = make_lines_df(
        spark,
        *(make_line(f"23{q:02}.gz", 1, source="pos", units=q) for q in (1, 2, 3, 4, 5)),
        *(make_line(f"23{q:02}.gz", 2, source="web", units=2) for q in (1, 2, 3)),
        *(
            make_line(f"23{q:02}.gz", 3, source="web" if q < 3 else "webs")
            for q in (1, 2, 3)
        ),
    )
    panel = build_panel(
        period_sales(lines, quarterly_settings),
        make_catalog_df(spark, ("1", "P")),
        quarterly_settings,
    )
    result = rows_by_key(estimate(panel, quarterly_settings).estimates, *SERIES_KEY)
    estimated = [result[outlet, "care"]["units_estimate"] for outlet in (1, 2, 3)]
    assert estimated == approx([10, 10, None])


@pytest.mark.parametrize(
    "wrong",
    [
        {"class_of_type": {}},
        {"max_period": 100},
        {"season_length": 15},
        {"min_months": 0},
    ],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_batches_are_unioned_by_name_and_consolidated(spark):
    first_batch = make_panel_df(spark, make_series(1, "E", [1, 2]))
    second_batch = make_panel_df(spark, make_series(1, "E", [2]))
    unioned = union_batches(
        first_batch, second_batch.select(*reversed(second_batch.columns))
    )
    assert unioned.count() == 3
    assert (
        rows_by_key(consolidate_panel(unioned), *PANEL_KEY)[1, "E", "23", 2]["units"]
        == 20
    )
    assert union_batches().isEmpty()
    assert union_batches().dtypes == first_batch.dtypes


def monthly(months):
    return st.fixed_dictionaries({month: st.integers(1, 500) for month in months})


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    complete=st.lists(monthly(ALL_MONTHS), min_size=1, max_size=4),
    partial=st.lists(
        st.sets(st.integers(1, 12), min_size=1, max_size=11).flatmap(monthly),
        max_size=4,
    ),
    factor=st.integers(2, 9),
    n_partitions=st.integers(1, 5),
)
def test_invariants_hold_on_random_panels(
    spark, complete, partial, factor, n_partitions
):
    def make_panel(units_by_outlet):
        return make_panel_df(
            spark,
            *(make_series(n, "E", v, units=v) for n, v in enumerate(units_by_outlet)),
        )

    run = estimate(make_panel(complete + partial).repartition(n_partitions))
    profile = collect_rows(run.profile)
    result = rows_by_key(run.estimates, "outlet_id")
    assert_same_rows(
        list(result.values()), brute_force.estimates(collect_rows(run.panel))
    )
    assert sum(row["units_index"] for row in profile) == approx(12)
    for outlet, values in enumerate(complete + partial):
        observed = sum(values.values())
        estimated = result[outlet]["units_estimate"]
        assert result[outlet]["units_observed"] == observed
        if len(values) < 10:
            assert estimated is None
        else:
            assert (
                estimated == approx(observed)
                if len(values) == 12
                else estimated > observed
            )

    scaled = {month: value * factor for month, value in complete[0].items()}
    assert_same_rows(estimate(make_panel([scaled, *complete[1:]])).profile, profile)
