"""Summary statistics from bounded-size, mergeable sketches and from samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from fullyear.operators.joins import join_lookup
from fullyear.operators.lines import counted_lines, filter_product_lines
from fullyear.operators.ordering import MEDIAN, running_totals
from fullyear.operators.profile import normalize_profile, nullify_partial_indices
from fullyear.operators.series import conditional_indices, outlet_coverage
from fullyear.schemas import MEASURES, PERIOD, PROFILE_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# HyperLogLog with 2^14 registers: a standard error of 0.8% in at most 16 kB.
_HLL_LOG_REGISTERS = 14


def approx_seasonal_profile(
    panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the seasonal profile from approximate medians, in one pass with no size check."""
    medians = (
        nullify_partial_indices(conditional_indices(panel, settings))
        .groupBy(*PROFILE_KEY)
        .agg(
            count("revenue_index").alias("n_series"),
            *(
                percentile_approx(f"{m}_index", MEDIAN, _PERCENTILE_ACCURACY).alias(
                    f"{m}_median"
                )
                for m in MEASURES
            ),
        )
    )
    return normalize_profile(medians, settings)


def approx_revenue_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Approximate monthly outlet revenue quantiles, one row per class, period and percentile."""
    group_key = ["product_class", *PERIOD]
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("revenue").cast("double"), probabilities, _PERCENTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        panel.groupBy(*group_key)
        .agg(count("*").alias("n_outlets"), quantiles.alias("quantiles"))
        .select("*", explode(by_percentile).alias("pct", "revenue_quantile"))
        .select(*group_key, "pct", "n_outlets", "revenue_quantile")
    )


def approx_product_reach(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Approximate the number of distinct outlets that sold each product in each year."""
    approx_outlets = hll_sketch_estimate(
        hll_sketch_agg("outlet_id", _HLL_LOG_REGISTERS)
    )
    return (
        filter_product_lines(sales, settings)
        .groupBy("product_code", "year")
        .agg(count("*").alias("n_lines"), approx_outlets.alias("approx_outlets"))
    )


def assortment_sketches(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the line count and an HLL sketch of outlet-product `pairs` per class and period."""
    pair_sketch = hll_sketch_agg(
        xxhash64("outlet_id", "product_code"), _HLL_LOG_REGISTERS
    )
    return (
        counted_lines(sales, catalog, settings)
        .groupBy("product_class", *PERIOD)
        .agg(F.sum("n_listings").alias("n_lines"), pair_sketch.alias("pairs"))
    )


def assortment_rollup(sketches: DataFrame) -> DataFrame:
    """Approximate monthly and year-to-date distinct pair counts from `assortment_sketches` alone."""
    ytd_window = Window.partitionBy("product_class", "year").orderBy("month")
    return sketches.select(
        "product_class",
        *PERIOD,
        "n_lines",
        hll_sketch_estimate("pairs").alias("approx_pairs"),
        hll_sketch_estimate(hll_union_agg("pairs").over(ytd_window)).alias(
            "approx_pairs_to_date"
        ),
    )


def frequent_products(
    sales: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULTS,
    one_in: int = 200,
) -> DataFrame:
    """Return products that account for at least `1 / one_in` of their class's counted lines.

    The counts are exact: with one counter per product, a sketch would save nothing.
    """
    product_counts = materialize(
        counted_lines(sales, catalog, settings)
        .groupBy("product_class", "product_code")
        .agg(F.sum("n_listings").alias("n_lines"))
    )
    class_totals = product_counts.groupBy("product_class").agg(
        F.sum("n_lines").alias("class_lines")
    )
    return (
        join_lookup(product_counts, class_totals, ["product_class"])
        .where(col("n_lines") * one_in >= col("class_lines"))
        .select("product_class", "product_code", "class_lines", "n_lines")
        .withColumnRenamed("n_lines", "approx_lines")
    )


def sample_outlets(panel: DataFrame, seed: int, one_in: int = 10) -> DataFrame:
    """Flag `1 / one_in` of the outlets in each coverage stratum, rounded up, as `sampled`.

    Outlets are selected in the order of a seeded hash of their id, so the sample is independent of
    outlet size and row order.
    """
    outlets = outlet_coverage(panel).withColumns(
        {"draw": xxhash64(lit(seed).cast("bigint"), "outlet_id"), "n": lit(1)}
    )
    ranked = running_totals(outlets, ["outlet_months"], ["draw", "outlet_id"], ["n"])
    is_sampled = (col("n_running") - 1) * one_in < col("n_overall")
    return ranked.select("outlet_id", "outlet_months", is_sampled.alias("sampled"))
