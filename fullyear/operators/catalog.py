"""Product catalog filtering and classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, desc, lit, try_element_at

from fullyear.functions.text import normalize_code
from fullyear.settings import DEFAULTS, Settings


def filter_product_types(
    catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep rows whose type code exactly matches a key in `settings.class_of_type`."""
    return catalog.where(col("type_code").isin(*settings.class_of_type))


def recode_product_class(
    catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `product_class` from the type code, or null if the type is unmapped."""
    map_literals = [
        lit(value) for pair in settings.class_of_type.items() for value in pair
    ]
    return catalog.withColumn(
        "product_class", try_element_at(create_map(*map_literals), "type_code")
    )


def classify_catalog(catalog: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to mapped types, normalise codes and add the class. Keep duplicates and null codes."""
    filtered = filter_product_types(catalog, settings)
    return recode_product_class(
        filtered.withColumn("product_code", normalize_code()), settings
    )


def catalog_listings(
    catalog: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Count catalog rows per product code, class and `by` columns, as `n_listings`.

    A sale counts once per listing. Using the count as a multiplier avoids join fan-out when a
    code is listed more than once.
    """
    return (
        classify_catalog(catalog, settings)
        .where(col("product_code").isNotNull())
        .groupBy(*by, "product_code", "product_class")
        .agg(count("*").alias("n_listings"))
    )


def product_class_counts(
    catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count catalog rows per class, most frequent class first."""
    return (
        classify_catalog(catalog, settings)
        .groupBy("product_class")
        .agg(count("*").alias("n_products"))
        .orderBy(desc("n_products"), "product_class")
    )
