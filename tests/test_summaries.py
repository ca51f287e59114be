"""Tests for the accuracy of approximate aggregates and for outlet sampling."""

import math
from collections import Counter, defaultdict

import pytest

from fullyear import scan_sales
from fullyear.analysis.summaries import sample_outlets
from fullyear.plans import sql_fragments as sql
from fullyear.plans import summaries
from fullyear.plans.estimation import BUILD_PANEL_SQL
from fullyear.schemas import MEASURES, PROFILE_KEY
from tests.building import make_panel_df, make_series
from tests.comparing import assert_same_rows, rows_by_key, collect_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate: float, values: list[float], quantile: float) -> None:
    values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.005) * n))
    max_rank = min(n, math.ceil((quantile + 0.005) * n) + 1)
    assert values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9


def test_approximate_medians(spark, data_dir):
    indices = defaultdict(list)
    for row in run_sql(f"{sql.WITH_ESTIMATES} SELECT * FROM paired", data_dir):
        indices[row["product_class"], row["month"]].append(row)
    profile = rows_by_key(
        summaries.approx_seasonal_profile(spark, data_dir), *PROFILE_KEY
    )
    assert len(profile) == len(
        run_sql(f"{sql.WITH_ESTIMATES} SELECT * FROM profile", data_dir)
    )
    index_sums = Counter()
    for key, row in profile.items():
        assert row["n_series"] == len(indices[key])
        for m in MEASURES:
            index_sums[key[0], m] += row[f"{m}_index"] or 0
            if indices[key]:
                assert_near_rank(
                    row[f"{m}_median"], [r[f"{m}_index"] for r in indices[key]], 0.5
                )
            else:
                assert row[f"{m}_median"] is None
    assert list(index_sums.values()) == pytest.approx([12] * 4)


def test_approximate_quantiles(spark, data_dir):
    revenues = defaultdict(list)
    for row in run_sql(BUILD_PANEL_SQL, data_dir):
        revenues[row["product_class"], row["year"], row["month"]].append(
            float(row["revenue"])
        )
    rows = collect_rows(summaries.approx_revenue_quantiles(spark, data_dir))
    assert len(rows) == 6 * len(revenues)
    for row in rows:
        values = revenues[row["product_class"], row["year"], row["month"]]
        assert row["n_outlets"] == len(values)
        assert_near_rank(row["revenue_quantile"], values, row["pct"] / 100)


def test_approximate_product_reach(spark, data_dir):
    reference_sql = f"""{sql.WITH_SALES}
        SELECT product_code, year, count(*) AS n_lines, count(DISTINCT outlet_id) AS n
        FROM kept WHERE product_code IS NOT NULL GROUP BY ALL"""
    exact = rows_by_key(run_sql(reference_sql, data_dir), "product_code", "year")
    result = rows_by_key(
        summaries.approx_product_reach(spark, data_dir), "product_code", "year"
    )
    assert result.keys() == exact.keys()
    for key, row in result.items():
        assert row["n_lines"] == exact[key]["n_lines"]
        assert row["approx_outlets"] == pytest.approx(exact[key]["n"], rel=0.05, abs=2)


def test_approximate_assortment_year_to_date(spark, data_dir):
    reference_sql = f"""{sql.WITH_PANEL}
        SELECT product_class, year, up_to AS month, count(*) FILTER (c.month = up_to) AS n_lines,
            count(DISTINCT (outlet_id, product_code)) FILTER (c.month = up_to) AS approx_pairs,
            count(DISTINCT (outlet_id, product_code)) AS approx_pairs_to_date
        FROM (SELECT *, unnest(range(month, 15)) AS up_to FROM counted) c
        GROUP BY product_class, year, up_to HAVING n_lines > 0"""
    exact = rows_by_key(
        run_sql(reference_sql, data_dir), "product_class", "year", "month"
    )
    result = rows_by_key(
        summaries.approx_assortment_rollup(spark, data_dir),
        "product_class",
        "year",
        "month",
    )
    assert result.keys() == exact.keys()
    for key, row in result.items():
        assert row["n_lines"] == exact[key]["n_lines"]
        for column in ("approx_pairs", "approx_pairs_to_date"):
            assert row[column] == pytest.approx(exact[key][column], rel=0.05, abs=2)


def test_sample_is_stratified_unbiased_and_deterministic(spark):
    panel_df = make_panel_df(
        spark,
        *(make_series(n, "E", range(1, 2 + n % 3)) for n in range(2000)),
        make_series(-1, "E", range(1, 9)),
    )

    def draw_sample(df, seed):
        return {
            row["outlet_id"]: row["outlet_months"]
            for row in collect_rows(sample_outlets(df, seed))
            if row["sampled"]
        }

    sample = draw_sample(panel_df, 1)
    assert Counter(sample.values()) == {1: 67, 2: 67, 3: 67, 8: 1}
    assert 0.35 < sum(outlet < 1000 for outlet in sample) / len(sample) < 0.65
    assert draw_sample(panel_df.repartition(5), 1) == sample != draw_sample(panel_df, 2)


def test_trial_output_contains_all_lines_for_sampled_outlets(spark, odd_dir, tmp_path):
    outlets = collect_rows(
        summaries.sample_trial_outlets(spark, odd_dir, output=str(tmp_path))
    )
    sampled_ids = [row["outlet_id"] for row in outlets if row["sampled"]]
    reference_sql = f"""{sql.WITH_SALES}
        SELECT year, month, outlet_id, nullif(product_code, '') AS product_code,
            nullif(source, '') AS source, units, revenue
        FROM sales WHERE year = '23' AND outlet_id IN {sampled_ids}"""
    trial_df = scan_sales(spark, str(tmp_path / "trial")).drop("file_name")
    assert_same_rows(trial_df, run_sql(reference_sql, odd_dir))
