"""Audits of the sales dropped or overcounted by the source filter and the catalog join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, when

from fullyear.functions.arithmetic import measure_totals, zero_if_null, ratio
from fullyear.functions.text import normalize_code, source_matches
from fullyear.operators.catalog import catalog_listings, recode_product_class
from fullyear.operators.joins import join_lookup
from fullyear.operators.lines import join_by_code, filter_valid_lines
from fullyear.schemas import MEASURES, PERIOD, TOTAL_TYPE
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize


def _sales_aggregates() -> list[Column]:
    return [
        count_distinct("outlet_id").alias("n_outlets"),
        count("*").alias("n_lines"),
        *measure_totals(),
    ]


def source_mix(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate sales by period and source, flagging whether each source passes the filter."""
    source_totals = materialize(
        sales.fillna({"source": ""})
        .groupBy(*PERIOD, "source")
        .agg(*_sales_aggregates())
    )
    period_totals = source_totals.groupBy(*PERIOD).agg(
        F.sum("n_lines").alias("period_lines")
    )
    return join_lookup(source_totals, period_totals, PERIOD).select(
        *PERIOD,
        "source",
        source_matches(settings.source_pattern).alias("passes"),
        "n_outlets",
        "n_lines",
        *MEASURES,
        ratio("n_lines", "period_lines").alias("line_share"),
    )


def unmatched_products(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sold products excluded from the panel, with the reason: 'unlisted' or 'other_type'."""
    catalog_products = (
        recode_product_class(catalog, settings)
        .groupBy(normalize_code().alias("product_code"))
        .agg((count("product_class") > 0).alias("has_class"))
    )
    valid_lines = filter_valid_lines(sales, settings).where(isnotnull("product_code"))
    reason = when(isnull("has_class"), "unlisted").when(~col("has_class"), "other_type")
    return (
        join_by_code(valid_lines, catalog_products, "left")
        .withColumn("reason", reason)
        .where(isnotnull("reason"))
        .groupBy("product_code", "reason")
        .agg(*_sales_aggregates())
    )


def catalog_duplicate_impact(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return products with duplicate catalog listings and the sales overcounted as a result."""
    duplicate_products = materialize(
        catalog_listings(catalog, settings)
        .groupBy("product_code")
        .agg(F.sum("n_listings").alias("n_listings"), count("*").alias("n_classes"))
        .where(col("n_listings") > 1)
    )
    product_sales = (
        join_by_code(filter_valid_lines(sales, settings), duplicate_products)
        .groupBy("product_code")
        .agg(count("*").alias("n_lines"), *measure_totals())
    )
    extra_listings = col("n_listings") - 1
    return duplicate_products.join(product_sales, "product_code", "left").select(
        *duplicate_products.columns,
        zero_if_null("n_lines").alias("n_lines"),
        *(
            (zero_if_null(m) * extra_listings).cast(TOTAL_TYPE).alias(f"excess_{m}")
            for m in MEASURES
        ),
    )
