"""Check each query's schema and compare its results with the reference SQL run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from fullyear.plans.index import QUERIES, STATEMENTS
from fullyear.session import configured
from tests.building import LOW_THRESHOLDS
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.odd_tables import write_edge_case_tables

# Column names and types that downstream consumers of each query depend on.
EXPECTED_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("layouts.txt").read_text().splitlines()
)
SIZE_DEPENDENT_QUERIES = [
    "annual_estimates",
    "cleaning_waterfall",
    "copied_files",
    "estimate_backtest",
    "ingest_funnel",
    "median_indices",
    "outlet_ranking",
    "product_seasonal_profiles",
    "seasonal_outliers",
    "stream_gate_crossings",
    "unmatched_products",
]


def run_queries_concurrently(
    request, spark, data_dir: str, spark_conf: dict
) -> dict[str, Future]:
    """Run the queries of all selected tests using this fixture concurrently, as planning dominates."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name: str) -> list[dict]:
        result_df = QUERIES[name](spark, data_dir)
        schema = ", ".join(map(" ".join, result_df.dtypes))
        assert schema == EXPECTED_SCHEMAS.get(name, schema)
        return collect_rows(result_df)

    with configured(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-tables")
    write_edge_case_tables(data_dir, with_sales=False)
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    non_utc_conf = {"spark.sql.session.timeZone": "America/Los_Angeles"}
    return run_queries_concurrently(request, spark, odd_dir, non_utc_conf)


@pytest.fixture(scope="module")
def results_beyond_limits(request, spark, odd_dir):
    return run_queries_concurrently(request, spark, odd_dir, LOW_THRESHOLDS)


@pytest.fixture(scope="module")
def small_results(request, spark, small_dir):
    return run_queries_concurrently(request, spark, small_dir, {})


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_queries_concurrently(request, spark, empty_dir, {})


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_edge_cases(odd_results, odd_dir, name):
    assert_same_rows(odd_results[name].result(), run_sql(STATEMENTS[name], odd_dir))


@pytest.mark.parametrize(
    "name", [name for name in EXPECTED_SCHEMAS if name not in STATEMENTS]
)
def test_query_without_reference_sql_has_expected_schema(odd_results, name):
    odd_results[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_duckdb_above_size_thresholds(results_beyond_limits, odd_dir, name):
    assert_same_rows(
        results_beyond_limits[name].result(), run_sql(STATEMENTS[name], odd_dir)
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_small_dataset(small_results, small_dir, name):
    assert_same_rows(small_results[name].result(), run_sql(STATEMENTS[name], small_dir))


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_sales(empty_results, empty_dir, name):
    rows = empty_results[name].result()
    if name in STATEMENTS:
        assert_same_rows(rows, run_sql(STATEMENTS[name], empty_dir))
    else:
        assert bool(rows) == (name in ("scan_catalog", "merge_catalog_release"))


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("annual_estimates", lambda row: (row["outlet_id"], row["product_class"])),
        ("sort_by_outlet", lambda row: (row["outlet_id"], row["product_class"])),
        ("seasonal_profile", lambda row: (row["product_class"], row["month"])),
        ("product_class_counts", lambda row: -row["n_products"]),
    ],
)
def test_results_have_expected_sort_order(spark, odd_dir, name, order):
    rows = collect_rows(QUERIES[name](spark, odd_dir))
    assert rows == sorted(rows, key=order)
