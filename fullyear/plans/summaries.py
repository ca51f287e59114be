"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from fullyear.analysis import summaries
from fullyear.operators.joins import join_lookup
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import CLOSED_YEAR, Inputs, output_folder
from fullyear.sources.sales_export import write_sales_folder
from fullyear.sources.published import PublishedTable
from fullyear.workspace import materialize


def approx_seasonal_profile(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compute the seasonal profile using approximate medians."""
    return summaries.approx_seasonal_profile(Inputs(spark, data_dir).panel(year))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of monthly outlet revenue per class and period."""
    return summaries.approx_revenue_quantiles(Inputs(spark, data_dir).panel())


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct outlet count per product and year."""
    return summaries.approx_product_reach(Inputs(spark, data_dir).sales())


def approx_assortment_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sketches per class and period, then merge to count outlet-product pairs to date."""
    inputs = Inputs(spark, data_dir)
    sketches = summaries.assortment_sketches(inputs.sales(), inputs.catalog())
    published = PublishedTable(
        spark, f"{output_folder(spark, output)}/sketches"
    ).publish(sketches)
    return summaries.assortment_rollup(published)


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that drive each class's profile: those with at least 0.5% of its lines."""
    inputs = Inputs(spark, data_dir)
    return summaries.frequent_products(inputs.sales(), inputs.catalog())


FREQUENT_PRODUCTS_SQL = f"""{sql.WITH_PANEL}
SELECT product_class, product_code,
    (sum(count(*)) OVER (PARTITION BY product_class))::BIGINT AS class_lines,
    count(*) AS approx_lines
FROM counted GROUP BY product_class, product_code QUALIFY approx_lines * 200 >= class_lines"""


def sample_trial_outlets(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    output: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample 10% of outlets, stratified by coverage, and write their lines to `trial/`."""
    inputs = Inputs(spark, data_dir)
    outlets = materialize(summaries.sample_outlets(inputs.panel(year), seed))
    sampled_ids = outlets.where("sampled").select("outlet_id")
    sales = join_lookup(inputs.sales(year), sampled_ids, ["outlet_id"], "semi")
    write_sales_folder(sales, f"{output_folder(spark, output)}/trial")
    return outlets
