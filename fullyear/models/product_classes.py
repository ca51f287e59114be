"""Product class inference from sales features."""

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    covar_pop,
    get,
    hypot,
    isnotnull,
    log,
    log1p,
    pmod,
    sin,
    stddev_pop,
    when,
    xxhash64,
)

from fullyear.functions.arithmetic import zero_if_null
from fullyear.functions.periods import MONTHS_PER_YEAR, is_calendar_month
from fullyear.models.logistic import fit_probability
from fullyear.operators.catalog import catalog_listings
from fullyear.operators.lines import filter_product_lines
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize

# A log-price standard deviation below this is rounding noise rather than price variation.
_MIN_SPREAD = 1e-3


def infer_product_class(
    sales: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULTS,
    target_class: str = "X",
    min_lines: int = 20,
    n_folds: int = 4,
) -> DataFrame:
    """Return each product's probability of belonging to `target_class`, as `<class>_score`.

    Only products with at least `min_lines` sales lines are scored. The model is trained on the
    price level, price spread, pack counts and seasonality of products with exactly one listed
    class. Predictions are out-of-fold, so a product's own catalog label cannot leak into its score.
    """
    features_df = _compute_product_features(sales, settings)
    feature_cols = [
        name for name in features_df.columns if name not in ("product_code", "n_lines")
    ]
    labels = (
        catalog_listings(catalog, settings)
        .groupBy("product_code")
        .agg(when(count("*") == 1, F.min("product_class")).alias("listed_class"))
    )
    products = materialize(
        features_df.where(col("n_lines") >= min_lines)
        .join(labels, "product_code", "left")
        .withColumn("fold", pmod(xxhash64("product_code"), n_folds).cast("int"))
    )

    def fit_fold(fold: int) -> Column:
        train_df = products.where(isnotnull("listed_class") & (col("fold") != fold))
        return fit_probability(
            train_df, feature_cols, col("listed_class") == target_class
        )

    with ThreadPool(n_folds) as pool:
        scores = pool.map(
            inheritable_thread_target(sales.sparkSession)(fit_fold), range(n_folds)
        )
    score = get(array(*scores), "fold").alias(f"{target_class.lower()}_score")
    return products.select("product_code", "n_lines", "listed_class", score)


def _compute_product_features(sales: DataFrame, settings: Settings) -> DataFrame:
    units = col("units").cast("double")
    angle = col("month") * (math.tau / MONTHS_PER_YEAR)
    lines = (
        filter_product_lines(sales, settings)
        .where((col("units") > 0) & (col("revenue") > 0))
        .select(
            "product_code",
            log(col("revenue").cast("double") / units).alias("price"),
            log1p(units).alias("packs"),
            when(is_calendar_month(), angle).alias("angle"),
        )
        .withColumns({"winter": cos("angle"), "spring": sin("angle")})
    )
    winter_cov, spring_cov = (
        zero_if_null(covar_pop("packs", c)) for c in ("winter", "spring")
    )
    return lines.groupBy("product_code").agg(
        count("*").alias("n_lines"),
        log(count("*")).alias("popularity"),
        avg("price").alias("price_level"),
        F.pow(avg("price"), 2).alias("price_level_squared"),
        log(stddev_pop("price") + _MIN_SPREAD).alias("price_spread"),
        F.pow(log(stddev_pop("price") + _MIN_SPREAD), 2).alias("price_spread_squared"),
        avg("packs").alias("pack_level"),
        winter_cov.alias("winter_peak"),
        spring_cov.alias("spring_peak"),
        hypot(winter_cov, spring_cov).alias("seasonality"),
    )
