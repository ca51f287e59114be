"""Test iterative models against brute-force references and trained models on held-out data."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, ltrim, when
from pytest import approx

from fullyear import estimate
from fullyear.models import bootstrap
from fullyear.models.dropout import outlet_dropout_risk
from fullyear.models.forecast import forecast_monthly_revenue
from fullyear.models.low_rank import low_rank_completion
from fullyear.models.product_classes import infer_product_class
from fullyear.models.segments import (
    CLASS_FALLBACK_ID,
    cluster_shapes,
    segment_profile_estimates,
)
from fullyear.plans import models
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import Inputs
from fullyear.schemas import PROFILE_KEY, SERIES_KEY
from fullyear.sources.published import PublishedTable
from tests import brute_force
from tests.building import ALL_MONTHS, make_panel_df, make_series
from tests.comparing import assert_same_rows, rows_by_key, collect_rows, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def filter_series_by_class(all_series: dict, product_class: str) -> list[dict]:
    return [
        months
        for (_, series_class), months in all_series.items()
        if series_class == product_class
    ]


def make_revenue_panel(spark, matrix: np.ndarray):
    """Build a panel with one class E series per row of monthly revenues, skipping NaN months."""
    observed = [
        {m: v for m, v in zip(ALL_MONTHS, row) if not math.isnan(v)} for row in matrix
    ]
    return make_panel_df(
        spark,
        *(
            make_series(n, "E", months, revenue=months)
            for n, months in enumerate(observed)
        ),
    )


def make_seasonal_revenues(n_outlets: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate monthly revenues for outlets that peak in summer or winter.

    Return the ground truth and a copy with two consecutive months masked for every third outlet.
    """
    rng = np.random.default_rng(seed)
    seasonality = np.outer(
        rng.choice([-0.7, 0.7], n_outlets), np.cos(np.arange(12) * np.pi / 6)
    )
    actual = np.exp(
        rng.normal(7, 1, (n_outlets, 1))
        + seasonality
        + rng.normal(0, 0.05, seasonality.shape)
    )
    masked = actual.copy()
    for row in masked[::3]:
        gap_start = rng.integers(11)
        row[gap_start : gap_start + 2] = np.nan
    return actual, masked


def area_under_curve(rows: list[dict], is_positive, score_col: str) -> float:
    positive_mask = np.array([is_positive(row) for row in rows])
    ranks = pd.Series([row[score_col] for row in rows]).rank()[positive_mask]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~positive_mask).sum()


def test_refined_estimates_match_brute_force(spark, data_dir):
    all_series = {
        key: calendar_months
        for key, months in brute_force.monthly_revenues(data_dir).items()
        if (calendar_months := {m: v for m, v in months.items() if m <= 12})
    }
    profiles = {}
    for product_class in "EX":
        index = dict.fromkeys(ALL_MONTHS, 1.0)
        for _ in range(5):
            ratios = defaultdict(list)
            for months in filter_series_by_class(all_series, product_class):
                weight = sum(index[m] for m in months)
                total = sum(months.values())
                if len(months) >= 10 and weight > 0 and total > 0:
                    for month, revenue in months.items():
                        ratios[month].append(revenue * weight / total)
            medians = {month: median(ratios[month] or [0]) for month in ALL_MONTHS}
            index = {
                month: 12 * value / sum(medians.values())
                for month, value in medians.items()
            }
        profiles[product_class] = index

    coverage = Counter(
        o for o, _ in {(o, m) for (o, _), months in all_series.items() for m in months}
    )
    result = rows_by_key(models.refined_annual_estimates(spark, data_dir), *SERIES_KEY)
    assert result.keys() == all_series.keys()
    for (outlet, product_class), months in all_series.items():
        weight = sum(profiles[product_class][month] for month in months)
        expected = 12 * sum(months.values()) / weight
        meets_coverage = coverage[outlet] >= 10
        row = result[outlet, product_class]
        assert row["revenue_weight"] == approx(weight, rel=1e-9)
        assert row["revenue_estimate"] == (
            approx(expected, rel=1e-9) if meets_coverage else None
        )


def test_trimmed_profile_matches_brute_force(spark, data_dir):
    expected = []
    for product_class in "EX":
        revenues = [
            [months[month] for month in ALL_MONTHS]
            for months in filter_series_by_class(
                brute_force.monthly_revenues(data_dir), product_class
            )
            if set(months) == set(ALL_MONTHS) and sum(months.values()) > 0
        ]
        inliers = 12 * np.array(revenues) / np.sum(revenues, axis=1, keepdims=True)
        for _ in range(20):
            distances = np.abs(inliers - np.median(inliers, axis=0)).sum(axis=1)
            inliers = inliers[distances <= max(1e-6, 2 * np.median(distances))]
        medians = np.median(inliers, axis=0)
        counts = {
            "product_class": product_class,
            "n_start": len(revenues),
            "n_kept": len(inliers),
        }
        expected += [
            counts | {"month": month, "revenue_index": 12 * value / medians.sum()}
            for month, value in zip(ALL_MONTHS, medians)
        ]
    assert_same_rows(models.trimmed_seasonal_profile(spark, data_dir), expected)


def test_level_season_fit_reproduces_monthly_totals(spark, data_dir):
    all_series = brute_force.positive_monthly_revenues(data_dir)
    result = rows_by_key(models.level_season_fit(spark, data_dir), *PROFILE_KEY)
    fitted = Counter()
    actual = Counter()
    counts = Counter()
    for (_, product_class), months in all_series.items():
        index = {
            month: result[product_class, month]["revenue_index"] for month in months
        }
        level = sum(months.values()) / sum(index.values())
        for month, revenue in months.items():
            fitted[product_class, month] += level * index[month]
            actual[product_class, month] += revenue
            counts[product_class, month] += 1
    assert fitted == approx(actual, rel=1e-10)
    assert counts == {key: row["n_series"] for key, row in result.items()}
    assert mean(row["revenue_index"] for row in result.values()) == approx(1)


def assert_donors_are_near(result: dict, all_series: dict, tolerance: float) -> None:
    assert result.keys() == {
        key for key, months in all_series.items() if len(months) in (10, 11)
    }
    for (outlet, product_class), row in result.items():
        recipient = all_series[outlet, product_class]
        shares = np.array(list(recipient.values())) / sum(recipient.values())
        candidates = {}
        for (donor, donor_class), months in all_series.items():
            if donor_class == product_class and len(months) == 12:
                overlap_revenues = np.array([months[month] for month in recipient])
                scale = sum(months.values()) / overlap_revenues.sum()
                distance = np.linalg.norm(
                    shares - overlap_revenues / overlap_revenues.sum()
                )
                candidates[donor] = distance, scale * sum(recipient.values())
        assert (row["distance"], row["revenue_estimate"]) == approx(
            candidates[row["donor_id"]]
        )
        assert row["distance"] <= tolerance * min(candidates.values())[0] + 1e-12


def test_donor_estimates_use_approximate_nearest_neighbors(spark, data_dir):
    result = rows_by_key(models.donor_outlet_estimates(spark, data_dir), *SERIES_KEY)
    assert_donors_are_near(
        result, brute_force.positive_monthly_revenues(data_dir), 1.25
    )


def test_shape_clusters_match_recomputed_centroids(spark, data_dir, tmp_path):
    members = rows_by_key(
        models.seasonal_shape_clusters(spark, data_dir, output=str(tmp_path)),
        *SERIES_KEY,
    )
    published_clusters = rows_by_key(
        PublishedTable(spark, tmp_path / "clusters").read(),
        "product_class",
        "cluster_id",
    )
    shapes = {
        key: 12
        * np.array([months[month] for month in ALL_MONTHS])
        / sum(months.values())
        for key, months in brute_force.monthly_revenues(data_dir).items()
        if set(months) == set(ALL_MONTHS) and min(months.values()) > 0
    }
    assert members.keys() == shapes.keys()
    for product_class in "EX":
        keys = [key for key in shapes if key[1] == product_class]
        points = np.array([shapes[key] for key in keys])
        labels = np.array([members[key]["cluster_id"] for key in keys])
        centroids = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(keys)), labels]
        assert [members[key]["distance"] for key in keys] == approx(assigned_distances)
        assert (distances.argmin(axis=1) == labels).mean() > 0.99
        assert (assigned_distances**2).sum() < 0.6 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()
        for cluster_id in range(4):
            assert (
                published_clusters[product_class, cluster_id]["n_series"]
                == (labels == cluster_id).sum()
            )
            assert published_clusters[product_class, cluster_id][
                "mean_shape"
            ] == approx(centroids[cluster_id])


def test_clustering_isolates_rare_shape_in_large_input_with_outliers(spark):
    revenues, _ = make_seasonal_revenues(4500, seed=4)
    revenues[:40] = 100 + 900 * (np.arange(12) == 3)
    revenues[range(40, 52), range(12)] *= 100
    members = rows_by_key(
        cluster_shapes(make_revenue_panel(spark, revenues)).members, "outlet_id"
    )
    labels = np.array([members[n]["cluster_id"] for n in range(len(revenues))])
    points = 12 * revenues / revenues.sum(axis=1, keepdims=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert 40 <= (labels == labels[0]).sum() < 45


def test_clustering_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_shapes(
            make_revenue_panel(spark, make_seasonal_revenues(50, seed=5)[0]),
            max_passes=1,
        )


def test_identical_shapes_at_different_scales_form_one_cluster(spark):
    panel_df = make_revenue_panel(spark, np.outer([1, 3, 7, 1000], np.arange(1.0, 13)))
    assert {
        row["cluster_id"] for row in collect_rows(cluster_shapes(panel_df).members)
    } == {0}


def test_segment_profiles_outperform_single_profile_on_masked_months(spark):
    actual, masked = make_seasonal_revenues(240, seed=1)
    panel_df = make_revenue_panel(spark, masked)

    def compute_mape(estimates_df):
        rows = rows_by_key(estimates_df, "outlet_id")
        return mean(
            abs(rows[n]["revenue_estimate"] / actual[n].sum() - 1)
            for n in range(0, 240, 3)
        )

    assert compute_mape(segment_profile_estimates(panel_df)) < 0.25 * compute_mape(
        estimate(panel_df).estimates
    )


def test_segment_estimates_keep_all_series_and_apply_coverage_threshold(spark, odd_dir):
    result = rows_by_key(models.segment_profile_estimates(spark, odd_dir), *SERIES_KEY)
    baseline = rows_by_key(
        Inputs(spark, odd_dir).estimation("23").estimates, *SERIES_KEY
    )
    assert result.keys() == baseline.keys()
    assert {row["segment_id"] for row in result.values()} > {CLASS_FALLBACK_ID}
    for key, row in result.items():
        for column in ("outlet_months", "units_observed", "revenue_observed"):
            assert row[column] == baseline[key][column]
        assert (row["revenue_estimate"] is None) == (row["outlet_months"] < 10)
        if row["segment_id"] == CLASS_FALLBACK_ID:
            assert row["units_estimate"] == approx(baseline[key]["units_estimate"])


def test_low_rank_fit(spark, data_dir):
    all_series = {
        k: v
        for k, v in brute_force.positive_monthly_revenues(data_dir).items()
        if len(v) >= 6
    }
    result = rows_by_key(
        models.low_rank_panel_completion(spark, data_dir), *SERIES_KEY, "month"
    )
    assert len(result) == 12 * len(all_series)
    for product_class in "EX":
        keys = [key for key in all_series if key[1] == product_class]
        cells = [[result[*key, month] for month in ALL_MONTHS] for key in keys]
        log_fitted = np.log([[cell["revenue_fitted"] for cell in row] for row in cells])
        log_observed = np.log(
            [[float(cell["revenue"] or "nan") for cell in row] for row in cells]
        )
        assert np.isfinite(log_fitted).all()
        assert np.isfinite(log_observed).sum() == sum(
            len(all_series[key]) for key in keys
        )
        assert np.linalg.matrix_rank(log_fitted, tol=1e-7) <= 4
        baseline_sse = np.nansum(
            (log_observed - np.nanmean(log_observed, axis=1, keepdims=True)) ** 2
        )
        assert np.nansum((log_observed - log_fitted) ** 2) < 0.6 * baseline_sse


def test_low_rank_fit_recovers_masked_months(spark):
    actual, masked = make_seasonal_revenues(150, seed=2)
    result = rows_by_key(
        low_rank_completion(make_revenue_panel(spark, masked)), "outlet_id", "month"
    )
    masked_indices = np.argwhere(np.isnan(masked))
    errors = [
        math.log(result[n, m + 1]["revenue_fitted"] / actual[n, m])
        for n, m in masked_indices
    ]
    assert np.sqrt(np.mean(np.square(errors))) < 0.07


def test_low_rank_fit_handles_single_constant_series(spark):
    rows = collect_rows(
        low_rank_completion(make_panel_df(spark, make_series(1, "E", range(1, 7))))
    )
    assert [row["revenue_fitted"] for row in rows] == approx([100] * 12)


def test_bootstrap_replicates_match_brute_force_on_resampled_outlets(
    spark, odd_dir, any_size
):
    synthetic_df = make_revenue_panel(spark, make_seasonal_revenues(300, seed=3)[1])
    panel_df = (
        Inputs(spark, odd_dir)
        .panel("23")
        .union(synthetic_df.withColumn("outlet_id", col("outlet_id") + 1000))
    )
    statistics_df = bootstrap.compute_replicate_statistics(
        panel_df, Inputs(spark, odd_dir).settings, replicates=3, seed=5
    )
    result = {
        key: row["value"]
        for key, row in rows_by_key(
            statistics_df, "replicate", "statistic", *PROFILE_KEY
        ).items()
    }
    resampled_rows = collect_rows(bootstrap.resample(panel_df, replicates=3, seed=5))
    for replicate in range(4):
        replicate_rows = [
            row | {"outlet_id": (row["outlet_id"], draw_index)}
            for row in resampled_rows
            if row["replicate"] == replicate
            for draw_index in range(row["draws"])
        ]
        for (product_class, month, measure), index in brute_force.profile(
            replicate_rows
        ).items():
            assert result[
                replicate, f"{measure}_index", product_class, month
            ] == approx(index)
        market_total = sum(
            row["revenue_estimate"] or 0
            for row in brute_force.estimates(replicate_rows)
        )
        assert result[replicate, "revenue_estimate", "ALL", 0] == approx(market_total)


def test_market_interval_matches_theoretical_standard_error(spark, medium_dir):
    rows = rows_by_key(
        models.bootstrap_market_intervals(spark, medium_dir), "statistic", *PROFILE_KEY
    )
    query = f"{sql.WITH_ESTIMATES} SELECT * FROM estimates WHERE product_class = 'E'"
    outlet_estimates = [
        row["revenue_estimate"] or 0 for row in run_sql(query, medium_dir)
    ]
    market_row = rows["revenue_estimate", "E", 0]
    assert market_row["value"] == approx(sum(outlet_estimates))
    assert market_row["standard_error"] == approx(
        np.std(outlet_estimates) * math.sqrt(len(outlet_estimates)), rel=0.35
    )
    assert all(
        row["lower"] <= row["value"] <= row["upper"]
        for row in rows.values()
        if row["month"] <= 12
    )


def test_forecast_beats_baseline_without_target_year_leakage(spark, medium_dir):
    rows = collect_rows(models.forecast_monthly_revenue(spark, medium_dir))

    def compute_median_abs_error(column):
        return median(
            abs(r[column] - float(r["revenue_actual"]))
            for r in rows
            if r["revenue_actual"]
        )

    assert compute_median_abs_error(
        "revenue_forecast"
    ) < 0.75 * compute_median_abs_error("revenue_baseline")
    history_only_forecast_df = forecast_monthly_revenue(
        Inputs(spark, medium_dir).panel("22", "23"), ["22", "23"], "24"
    )
    assert_same_rows(
        history_only_forecast_df, [row | {"revenue_actual": None} for row in rows]
    )


def test_forecast_is_finite_for_all_edge_case_series(spark, odd_dir):
    query = f"""{sql.WITH_PANEL}
        SELECT outlet_id, product_class, month, revenue_baseline, revenue AS revenue_actual
        FROM (SELECT outlet_id, product_class, avg(revenue) AS revenue_baseline,
                unnest(range(1, 13)) AS month
            FROM panel WHERE year IN ('22', '23') AND panel.month <= 12
            GROUP BY outlet_id, product_class)
        LEFT JOIN (SELECT * FROM panel WHERE year = '24') USING (outlet_id, product_class, month)"""
    rows = collect_rows(models.forecast_monthly_revenue(spark, odd_dir))
    assert all(math.isfinite(row.pop("revenue_forecast")) for row in rows)
    assert_same_rows(rows, run_sql(query, odd_dir))


def test_dropout_risk_meets_auc_threshold_on_held_out_data(spark, large_dir):
    rows = collect_rows(models.outlet_dropout_risk(spark, large_dir))
    assert area_under_curve(rows, lambda row: row["missed_next"], "risk") > 0.72


def test_dropout_labels_match_sql_and_risk_has_no_lookahead(spark, odd_dir):
    query = f"""{sql.WITH_PANEL},
        present AS (
            SELECT DISTINCT outlet_id, {sql.RUNNING_MONTH} AS t FROM panel WHERE {sql.IS_CALENDAR_MONTH})
        SELECT outlet_id, {sql.period_label("t")} AS period,
            (outlet_id, t + 1) NOT IN (SELECT (outlet_id, t) FROM present) AS missed_next
        FROM present WHERE t // 12 = 24 AND t < (SELECT max(t) FROM present)"""
    panel_df = Inputs(spark, odd_dir).panel()
    rows = collect_rows(outlet_dropout_risk(panel_df, "24"))
    through_april_df = panel_df.where((col("year") != "24") | (col("month") <= 4))
    assert_same_rows(
        outlet_dropout_risk(through_april_df, "24"),
        [r for r in rows if r["period"] < "2404"],
    )
    assert all(0 <= row.pop("risk") <= 1 for row in rows)
    assert_same_rows(rows, run_sql(query, odd_dir))


def test_product_class_is_inferred_without_label_leakage(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    predictions = rows_by_key(
        models.infer_product_class(spark, medium_dir), "product_code"
    )
    labeled_rows = [row for row in predictions.values() if row["listed_class"]]
    assert (
        area_under_curve(
            labeled_rows, lambda row: row["listed_class"] == "X", "x_score"
        )
        > 0.78
    )

    code = min(
        row["product_code"]
        for row in labeled_rows
        if row["listed_class"] == "E" and row["product_code"].isdigit()
    )
    relabeled_type = when(ltrim("product_code", lit("0")) == code, "X").otherwise(
        col("type_code")
    )
    rescored_df = infer_product_class(
        inputs.sales(), inputs.catalog().withColumn("type_code", relabeled_type)
    )
    row = rows_by_key(rescored_df, "product_code")[code]
    assert (row["listed_class"], row["x_score"]) == (
        "X",
        approx(predictions[code]["x_score"], abs=1e-8),
    )


def test_only_eligible_edge_case_products_are_scored(spark, odd_dir):
    query = f"""{sql.WITH_PANEL}
        SELECT product_code, count(*) AS n_lines, (
            SELECT min(product_class) FROM listed WHERE listed.product_code = kept.product_code
            HAVING count(DISTINCT product_class) = 1) AS listed_class
        FROM kept WHERE product_code IS NOT NULL AND units > 0 AND revenue > 0
        GROUP BY product_code HAVING n_lines >= 20"""
    rows = collect_rows(models.infer_product_class(spark, odd_dir))
    assert all(0 <= row.pop("x_score") <= 1 for row in rows)
    assert_same_rows(rows, run_sql(query, odd_dir))
