"""Test reports, variants and audits against hand-calculated results on small inputs."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pytest import approx

from fullyear import Settings, build_panel, estimate
from fullyear.analysis import (
    audits,
    cleaning,
    coverage,
    duplicates,
    market,
    nowcast,
    prices,
    sensitivity,
    summaries,
    trends,
    variants,
)
from fullyear.operators import catalog, estimates, panel, profile
from fullyear.operators import series as series_steps
from fullyear.operators.lines import counted_lines
from fullyear.plans.index import QUERIES
from tests.building import (
    ALL_MONTHS,
    make_catalog_df,
    make_line,
    make_lines_df,
    make_panel_df,
    make_sales_df,
    make_series,
    make_df,
    utc,
)
from tests.comparing import rows_by_key, get_physical_plan

# Annual total of 240: the seasonal index is 6.5 in December and 0.5 in every other month.
DECEMBER_PEAK = dict.fromkeys(ALL_MONTHS, 10) | {12: 130}


def column_by_key(df, column: str, *key: str) -> dict:
    return {row_key: row[column] for row_key, row in rows_by_key(df, *key).items()}


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.fixture(scope="module")
def run(spark):
    """Estimate four outlets: 1 and 2 are complete, 3 lacks December, 4 is below min_months."""
    return estimate(
        make_panel_df(
            spark,
            make_series(1, "E", ALL_MONTHS, DECEMBER_PEAK, DECEMBER_PEAK),
            make_series(2, "E", ALL_MONTHS, DECEMBER_PEAK, DECEMBER_PEAK),
            make_series(3, "E", range(1, 12), 20, 20),
            make_series(4, "E", [1, 2, 5], 5, 5),
        )
    )


def test_seasonal_profile_intermediate_steps(run):
    totals = series_steps.series_totals(run.panel)
    assert column_by_key(totals, "revenue_total", "outlet_id") == {
        1: 240,
        2: 240,
        3: 220,
        4: 15,
    }
    counts = series_steps.series_month_counts(run.panel)
    assert column_by_key(counts, "series_months", "outlet_id") == {
        1: 12,
        2: 12,
        3: 11,
        4: 3,
    }
    indexed = series_steps.conditional_indices(run.panel)
    with_medians = profile.replace_with_median(
        profile.attach_medians(indexed, profile.median_indices(indexed))
    )
    january = rows_by_key(with_medians.where("month = 1"), "outlet_id")
    assert [(january[n]["units_own"], january[n]["units_index"]) for n in (1, 3)] == [
        (0.5, 0.5),
        (None, 0.5),
    ]
    index_by_month = column_by_key(
        profile.first_index_per_month(with_medians), "revenue_index", "month"
    )
    assert index_by_month == {
        month: value / 20 for month, value in DECEMBER_PEAK.items()
    }
    profile_totals = profile.profile_totals(profile.profile_with_medians(run.panel))
    assert collect_sorted_tuples(profile_totals) == [("E", 12, 0, 12, 12, 12, 12)]


def test_counts_by_class_file_and_month_of_year(spark):
    catalog_df = make_catalog_df(spark, ("1", "E"), ("1", "G"), ("2", "X"), ("3", "P"))
    assert collect_sorted_tuples(catalog.product_class_counts(catalog_df)) == [
        ("E", 2),
        ("X", 1),
    ]
    sales = make_sales_df(
        spark,
        make_line("2301_a.gz"),
        make_line("2301_b.gz", units=3),
        make_line("2201.gz", units=5),
    )
    sales_by_file = panel.file_monthly_sales(counted_lines(sales, catalog_df))
    assert column_by_key(sales_by_file, "units", "file_name") == {
        "2301_a.gz": 2,
        "2301_b.gz": 6,
        "2201.gz": 10,
    }
    pooled = panel.month_of_year_sales(build_panel(sales, catalog_df))
    assert collect_sorted_tuples(pooled, "month", "n_years", "n_lines", "units") == [
        (1, 2, 6, 18)
    ]


def test_market_totals_cube_and_pivot(run):
    columns = (
        "product_class",
        "n_outlets",
        "n_suppressed",
        "revenue_suppressed",
        "revenue_estimate",
    )
    totals = market.market_totals(run.estimates)
    assert collect_sorted_tuples(totals, *columns) == [
        ("ALL", 4, 1, 15, 960),
        ("E", 4, 1, 15, 960),
    ]
    cube = rows_by_key(
        market.build_sales_cube(run.panel), "product_class", "year", "month"
    )
    cells = [cube["ALL", "ALL", 0], cube["E", "23", 12], cube["ALL", "23", 1]]
    assert [(cell["n_outlets"], cell["revenue"]) for cell in cells] == [
        (4, 715),
        (2, 260),
        (4, 45),
    ]
    pivoted_row = rows_by_key(
        market.pivot_panel_by_month(run.panel), "outlet_id", "measure"
    )[4, "units"]
    assert [pivoted_row[f"m0{month}"] for month in range(1, 7)] == [
        5,
        5,
        None,
        None,
        5,
        None,
    ]


def test_tied_outlets_share_rank_decile_and_cumulative_share(run):
    columns = ("outlet_id", "revenue_rank", "decile", "cumulative_share")
    assert collect_sorted_tuples(market.outlet_ranking(run.estimates), *columns) == [
        (1, 2, 4, 1),
        (2, 2, 4, 1),
        (3, 1, 1, 0.5),
    ]


def test_deseasonalize_recovers_linear_trend(spark, run):
    growing_revenue = {month: DECEMBER_PEAK[month] * month for month in ALL_MONTHS}
    panel_df = make_panel_df(
        spark, make_series(9, "E", ALL_MONTHS, revenue=growing_revenue)
    )
    adjusted = trends.deseasonalize(panel_df, run.profile)
    assert column_by_key(adjusted, "revenue_adjusted", "month") == approx(
        {m: 20 * m for m in ALL_MONTHS}
    )
    assert collect_sorted_tuples(
        trends.series_trends(adjusted), "mean_revenue", "monthly_slope"
    ) == [(130, 20)]


def test_like_for_like_growth_and_profile_drift(spark):
    panel_df = make_panel_df(
        spark,
        make_series(1, "E", ALL_MONTHS, 20, 20, year="22"),
        make_series(1, "E", ALL_MONTHS, DECEMBER_PEAK, DECEMBER_PEAK),
        make_series(2, "E", [1, 2], 10, 10, year="22"),
        make_series(2, "E", [2, 3, 4], 15, 15),
    )
    growth = trends.like_for_like_growth(panel_df, "22", "23")
    assert collect_sorted_tuples(growth, "outlet_id", "n_months", "revenue_ratio") == [
        (1, 12, 1),
        (2, 1, 1.5),
    ]
    drift = column_by_key(
        trends.profile_drift(panel_df, "22", "23"), "revenue_ratio", "month"
    )
    assert (drift[1], drift[12]) == approx((0.5, 6.5))


def test_chained_index_is_unaffected_by_outlet_turnover(run):
    chain_index = column_by_key(
        trends.common_sample_trend(run.panel), "chain_index", "period"
    )
    assert chain_index == approx(
        {f"23{month:02}": 10 * value for month, value in DECEMBER_PEAK.items()}
    )


def test_observed_and_imputed_months_sum_to_estimate(run):
    monthly_rows = rows_by_key(
        variants.impute_missing_months(run), "outlet_id", "month"
    )
    assert (monthly_rows[3, 12]["kind"], monthly_rows[4, 12]["kind"]) == (
        "imputed",
        "missing",
    )
    assert sum(monthly_rows[3, month]["revenue"] for month in ALL_MONTHS) == approx(480)


def test_rolling_year_estimates_and_year_to_date_projection(spark, run):
    ytd_panel = make_panel_df(spark, make_series(1, "E", [1, 2], 30, 30, year="24"))
    rolling = variants.rolling_year_estimates(run.panel.union(ytd_panel)).where(
        "outlet_id = 1"
    )
    expected = {"2312": 240, "2401": 260, "2402": 280}
    assert column_by_key(rolling, "revenue_estimate", "span_end") == approx(expected)
    projected = variants.year_to_date_projection(ytd_panel, run.profile)
    assert projected.first().revenue_estimate == approx(720)


def test_estimates_by_product_class_and_type(spark):
    sales = make_sales_df(
        spark,
        *(
            make_line(f"23{m:02}.gz", 1, "1", revenue=DECEMBER_PEAK[m])
            for m in ALL_MONTHS
        ),
        *(make_line(f"23{m:02}.gz", 2, "1", revenue=10) for m in range(1, 12)),
        make_line("2301.gz", 2, "2", revenue=55),
    )
    catalog_df = make_catalog_df(spark, ("1", "E"), ("2", "G"))
    product_estimates = variants.product_annual_estimates(sales, catalog_df)
    assert collect_sorted_tuples(
        product_estimates, "product_code", "n_outlets", "revenue_estimate"
    ) == [("1", 2, 480), ("2", 1, 120)]
    outlet_estimates = estimate(build_panel(sales, catalog_df)).estimates
    assert column_by_key(outlet_estimates, "revenue_estimate", "outlet_id") == approx(
        {1: 240, 2: 360}
    )
    type_settings = Settings(class_of_type={"E": "E", "G": "G"})
    by_type = estimate(
        build_panel(sales, catalog_df, type_settings), type_settings
    ).estimates.where("outlet_id = 2")
    assert collect_sorted_tuples(by_type, "product_class", "revenue_estimate") == [
        ("E", 240),
        ("G", None),
    ]
    december = variants.product_seasonal_profiles(sales).where("month = 12")
    assert collect_sorted_tuples(december) == [("1", 12, 1, 1, 6.5)]


def test_panel_from_dated_facts(spark):
    rows = [
        (1, 7, utc(1997, 3, day), 2.0, revenue)
        for day, revenue in [(5, 1.5), (20, math.nan)]
    ]
    schema = "outlet_id int, product_code int, sold_on timestamp, units double, revenue double"
    classes = make_df(spark, [(7, "TIN")], "product_code int, product_class string")
    result = variants.panel_from_dated_facts(make_df(spark, rows, schema), classes)
    assert collect_sorted_tuples(result) == [(1, "TIN", "97", 3, 2, 4, 1.5)]


def test_backtest_detects_error_for_nonseasonal_outlet(spark):
    seasonal_series = [
        make_series(outlet, "E", ALL_MONTHS, DECEMBER_PEAK, DECEMBER_PEAK)
        for outlet in (1, 2)
    ]
    flat_series = make_series(3, "E", ALL_MONTHS)
    backtest = sensitivity.estimate_backtest(
        estimate(make_panel_df(spark, *seasonal_series, flat_series))
    )
    december_holdout = rows_by_key(backtest, "gap_months", "first_month")[1, 12]
    assert (december_holdout["mean_ratio"], december_holdout["median_error"]) == approx(
        (4 / 3, 0)
    )


def test_lower_coverage_threshold_includes_more_outlets(run):
    sweep = column_by_key(
        sensitivity.coverage_gate_sweep(run), "revenue_estimate", "basis", "min_months"
    )
    assert [sweep["outlet", min_months] for min_months in (3, 4, 11, 12)] == approx(
        [1080, 960, 960, 480]
    )


def test_extra_period_adds_sales_but_no_weight(spark):
    panel_df = make_panel_df(
        spark, make_series(1, "E", ALL_MONTHS), make_series(2, "E", range(1, 14))
    )
    impact = sensitivity.extra_period_impact(estimate(panel_df))
    assert collect_sorted_tuples(
        impact, "revenue_extra", "revenue_estimate", "revenue_estimate_12"
    ) == [(0, 1200, 1200), (100, 1300, 1200)]


def test_later_vintages_include_late_arriving_files(spark):
    lines = [make_line(f"23{month:02}.gz", at=utc(2024, 1, 31)) for month in ALL_MONTHS]
    sales = make_sales_df(
        spark, *lines, make_line("2301_b.gz", revenue=40, at=utc(2024, 3, 1))
    )
    vintages = sensitivity.estimate_vintages(
        counted_lines(sales, make_catalog_df(spark)), max_wait=3
    )
    assert column_by_key(vintages, "revenue_ratio", "months_waited") == approx(
        {1: 0.75, 2: 0.75, 3: 1}
    )


def test_nowcast_applies_historical_completion_factors_to_recent_months(spark):
    arrivals = [
        (1, 1, 100),
        (1, 3, 20),
        (1, 4, 60),
        (2, 3, 200),
        (2, 4, 10),
        (3, 4, 40),
    ]
    lines = [
        make_line(f"230{m}.gz", revenue=amount, at=utc(2023, arrival_month, 1))
        for m, arrival_month, amount in arrivals
    ]
    result = nowcast.late_sales_nowcast(
        counted_lines(make_sales_df(spark, *lines), make_catalog_df(spark))
    )
    assert collect_sorted_tuples(
        result, "period", "age", "completion_factor", "revenue_expected"
    ) == [("2301", 3, 1, 180), ("2302", 2, 1.5, 315), ("2303", 1, 1.65, 66)]


def test_price_index_ignores_volume_and_unmatched_items(spark):
    sales_rows = [
        (1, 1, 1, 10),
        (2, 1, 5, 100),
        (2, 2, 1, 900),
        (3, 2, 2, 900),
        (4, 3, 1, 1),
    ]
    lines = [
        make_line(f"230{m}.gz", outlet, units=n, revenue=amount)
        for m, outlet, n, amount in sales_rows
    ]
    result = prices.matched_price_index(
        counted_lines(make_sales_df(spark, *lines), make_catalog_df(spark))
    )
    assert collect_sorted_tuples(
        result, "period", "n_items", "price_index", "revenue_real"
    ) == [
        ("2301", 1, 100, 10),
        ("2302", 2, 200, 500),
        ("2303", 1, 100, 900),
        ("2304", 1, None, None),
    ]


def test_turnover_reconciles_with_outlet_counts(run):
    turnover = collect_sorted_tuples(coverage.outlet_turnover(run.panel))
    assert turnover[2] == ("2303", 3, 0, 0, 1)
    assert turnover[4] == ("2305", 4, 0, 1, 0)
    n_previous = 0
    for _, n_outlets, n_new, n_returning, n_lost in turnover:
        assert n_outlets == n_previous + n_new + n_returning - n_lost
        n_previous = n_outlets


def test_coverage_gap_spans_year_end_and_counts_dropped_lines(spark):
    sales = make_sales_df(
        spark,
        make_line("2211.gz"),
        make_line("2301.gz", source="est"),
        make_line("2302.gz"),
    )
    assert collect_sorted_tuples(
        coverage.coverage_gaps(sales, make_catalog_df(spark))
    ) == [(1, "2212", "2301", 2, 1)]


def test_detects_low_revenue_months_and_seasonal_outliers(spark, run):
    low_revenue_panel = make_panel_df(
        spark,
        make_series(9, "E", ALL_MONTHS, revenue=DECEMBER_PEAK | {3: 5, 4: 4.9, 12: 60}),
    )
    flagged = coverage.find_low_revenue_months(low_revenue_panel, run.profile)
    assert collect_sorted_tuples(flagged, "month", "revenue_expected") == [
        (4, 10),
        (12, 130),
    ]
    baseline = dict.fromkeys(ALL_MONTHS, 100)
    revenues = [
        baseline | {1: 100 + delta, 2: 100 - delta} for delta in (-2, -1, 0, 1, 30)
    ]
    panel_df = make_panel_df(
        spark,
        *(make_series(n, "E", ALL_MONTHS, revenue=r) for n, r in enumerate(revenues)),
    )
    outliers = coverage.seasonal_outliers(panel_df)
    assert collect_sorted_tuples(outliers, "outlet_id", "month", "score") == [
        (4, 1, 30),
        (4, 2, -30),
    ]


def test_source_and_product_code_audits(spark):
    catalog_df = make_catalog_df(
        spark, ("1", "E"), ("01", "E"), ("1", "X"), ("2", "P"), ("4", "E")
    )
    sales = make_sales_df(
        spark,
        *(make_line(code=code) for code in "11234"),
        *[make_line(source=None)] * 3,
    )
    mix = audits.source_mix(sales)
    assert collect_sorted_tuples(mix, "passes", "line_share") == [
        (False, 0.375),
        (True, 0.625),
    ]
    unmatched = audits.unmatched_products(sales, catalog_df)
    assert column_by_key(unmatched, "reason", "product_code") == {
        "2": "other_type",
        "3": "unlisted",
    }
    assert collect_sorted_tuples(
        audits.catalog_duplicate_impact(sales, catalog_df)
    ) == [("1", 3, 2, 2, 4, 40)]
    for one_in, expected_codes in [(4, ["1"]), (5, ["1", "4"])]:
        frequent = summaries.frequent_products(sales, catalog_df, one_in=one_in)
        assert (
            sorted(rows_by_key(frequent.where("product_class = 'E'"), "product_code"))
            == expected_codes
        )


def test_each_cleaning_step_removes_double_counted_revenue(spark):
    unit_counts = range(1, 6)
    resent_at = utc(2023, 2, 1) + timedelta(1)
    lines = make_lines_df(
        spark,
        *(make_line(f"23{m:02}.gz", 1 if m < 7 else 2) for m in ALL_MONTHS if m != 6),
        *(
            make_line("2306.gz", outlet, units=n, revenue=2)
            for outlet in (1, 2)
            for n in unit_counts
        ),
        make_line("2301_again.gz", at=resent_at),
    )
    assert collect_sorted_tuples(duplicates.copied_files(lines)) == [
        ("2301_again.gz", "2301.gz", 1, 10)
    ]
    linked = duplicates.linked_outlet_ids(
        make_sales_df(spark, *map(tuple, lines.collect())), "23"
    )
    assert collect_sorted_tuples(linked) == [(1, 1, 2, 12), (2, 1, 2, 12)]

    catalog_with_duplicates = make_catalog_df(spark, ("1", "E"), ("1", "X"), ("1", "X"))
    revenue_by_step = Counter()
    for row in cleaning.cleaning_waterfall(
        lines, catalog_with_duplicates, "23"
    ).collect():
        revenue_by_step[row.repair] += row.revenue_observed
    assert revenue_by_step == dict(zip(cleaning.CLEANING_STEPS, (420, 390, 130, 120)))
    cleaned = cleaning.cleaned_estimates(lines, catalog_with_duplicates, "23")
    assert collect_sorted_tuples(
        cleaned, "outlet_id", "product_class", "revenue_estimate"
    ) == [(1, "X", 120)]


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [("cleaned_annual_estimates", 2), ("product_annual_estimates", 1)],
)
def test_sales_lines_scan_count(spark, odd_dir, monkeypatch, name, n_scans):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    plans.append(get_physical_plan(QUERIES[name](spark, odd_dir)))
    assert "\n".join(plans).count("FileScan parquet [file_name") == n_scans


def test_reattach_measures_shuffles_panel_once(run):
    weighted = series_steps.outlet_coverage_window(
        estimates.attach_profile(run.panel, run.profile)
    )
    plan = get_physical_plan(estimates.reattach_measures(weighted, match_year=False))
    assert plan.count("Exchange hashpartitioning") == 1
