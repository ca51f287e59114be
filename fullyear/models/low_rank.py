"""Low-rank imputation of missing months using seasonal factors shared within a product class.

The model is log revenue = series level + month effect + factors weighted per series: probabilistic
PCA (Tipping and Bishop, 1999) with an unconstrained series level and missing values.

For series with the same observed months, everything the fit needs is linear in their second
moments. Spark aggregates these sufficient statistics in one pass into at most 12 rows for each of
4,095 month masks. Fitting on them is equivalent to fitting on all series, and returns one set of
linear coefficients per mask and month.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, transform

from fullyear.functions.periods import (
    CALENDAR_MONTHS,
    MONTHS_PER_YEAR,
    explode_calendar_months,
)
from fullyear.functions.vectors import (
    at_month,
    dot,
    month_mask,
    aggregate_elementwise,
    vector_sum,
)
from fullyear.operators.joins import join_lookup
from fullyear.operators.series import revenue_vectors, filter_positive_revenue_months
from fullyear.schemas import SERIES_KEY
from fullyear.workspace import materialize

# EM has converged when the RMS change in fitted log revenue between steps is below this value.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_EM_STEPS = 20_000
_MIN_NOISE = 1e-8


def low_rank_completion(
    panel: DataFrame, n_factors: int = 2, min_months: int = 6
) -> DataFrame:
    """Return twelve months of `revenue_fitted` per series with at least `min_months` of revenue."""
    observed = materialize(
        filter_positive_revenue_months(panel).select(*SERIES_KEY, "month", "revenue")
    )
    series = materialize(
        revenue_vectors(observed)
        .where(col("n_months") >= min_months)
        .withColumn("logs", transform("revenues", lambda x: log(x)))
        .withColumn("mean_log", vector_sum("logs") / col("n_months"))
        .select(
            *SERIES_KEY,
            "mean_log",
            month_mask("logs").alias("mask"),
            transform("logs", lambda x: x - col("mean_log")).alias("logs"),
        )
    )
    series_months = series.select("*", explode_calendar_months()).withColumn(
        "log", at_month("logs")
    )
    group_keys = ["product_class", "mask", "month"]
    moments = series_months.groupBy(*group_keys).agg(
        count("*").alias("n_series"),
        F.sum("log").alias("sum"),
        aggregate_elementwise(lambda x: F.sum(col("log") * x), "logs").alias(
            "products"
        ),
    )
    coefficients = moments.groupBy("product_class").applyInPandas(
        lambda stats: _fit_class(stats, n_factors),
        "product_class string, mask int, month int, slopes array<double>, intercept double",
    )
    fitted = exp(col("mean_log") + col("intercept") + dot("slopes", "logs"))
    return (
        join_lookup(series_months, coefficients, group_keys)
        .select(*SERIES_KEY, "month", fitted.alias("revenue_fitted"))
        .join(observed, [*SERIES_KEY, "month"], "left")
        .select(*SERIES_KEY, "month", "revenue", "revenue_fitted")
    )


def _fit_class(stats: pd.DataFrame, n_factors: int) -> pd.DataFrame:
    stats = stats.sort_values(["mask", "month"])
    n = MONTHS_PER_YEAR
    masks = stats["mask"].to_numpy()[::n]
    observed = (masks[:, None] >> np.arange(n) & 1).astype(float)

    # Sum of outer products of the series vectors (twelve log values and a constant 1), per mask.
    moments = np.zeros((len(masks), n + 1, n + 1))
    moments[:, :n, :n] = np.stack(stats["products"]).astype(float).reshape(-1, n, n)
    moments[:, :n, n] = moments[:, n, :n] = stats["sum"].to_numpy(float).reshape(-1, n)
    moments[:, n, n] = stats["n_series"].to_numpy()[::n]

    coefficients = _fit_projection_matrices(
        np.nan_to_num(moments), observed, n_factors
    ).reshape(-1, n + 1)
    return pd.DataFrame(
        {
            "product_class": stats["product_class"].iloc[0],
            "mask": np.repeat(masks, n),
            "month": np.tile(CALENDAR_MONTHS, len(masks)),
            "slopes": coefficients[:, :n].tolist(),
            "intercept": coefficients[:, n],
        }
    )


def _fit_projection_matrices(
    moments: np.ndarray, observed: np.ndarray, n_factors: int
) -> np.ndarray:
    """Use EM to fit one matrix per mask that maps a series vector to twelve fitted log values."""
    n = MONTHS_PER_YEAR
    counts = moments[:, n, n]
    month_counts = counts @ observed
    log_selector = np.eye(n + 1)[:n]
    bias_selector = np.eye(n + 1)[n]

    effects = moments[:, :n, n].sum(axis=0) / np.maximum(month_counts, 1)
    centring = observed[:, :, None] * (log_selector - np.outer(effects, bias_selector))
    eigvals, eigvecs = np.linalg.eigh(
        (centring @ moments @ centring.mT).sum(axis=0) / counts.sum()
    )
    factors = eigvecs[:, -n_factors:] * np.sqrt(np.maximum(eigvals[-n_factors:], 0))
    noise_var = max(eigvals[:-n_factors].mean(), _MIN_NOISE)

    prev_fitted = np.zeros((len(moments), n, n + 1))
    for _ in range(_MAX_EM_STEPS):
        # E-step: express each series' level and factor weights as linear maps of its vector.
        loadings = np.column_stack([np.ones(n), factors])
        design = observed[:, :, None] * loadings
        precision = design.mT @ design + np.diag([0] + [noise_var] * n_factors)
        weights = np.linalg.solve(
            precision, design.mT @ (log_selector - np.outer(effects, bias_selector))
        )
        posterior_cov = noise_var * counts[:, None, None] * np.linalg.inv(precision)
        fitted = loadings @ weights + np.outer(effects, bias_selector)
        delta, prev_fitted = fitted - prev_fitted, fitted
        if (
            (delta @ moments) * delta
        ).sum() < _CONVERGENCE_TOLERANCE**2 * n * counts.sum():
            return fitted

        # M-step: regress each month's log value minus the level on a constant and the weights.
        regressors = weights.copy()
        regressors[:, 0] = bias_selector
        gram = regressors @ moments @ regressors.mT
        gram[:, 1:, 1:] += posterior_cov[:, 1:, 1:]
        cross_moments = (log_selector - weights[:, :1]) @ moments @ regressors.mT
        cross_moments[:, :, 1:] -= posterior_cov[:, :1, 1:]
        coefficients = np.einsum(
            "mij,mj->mi",
            np.linalg.pinv(np.einsum("km,kij->mij", observed, gram)),
            np.einsum("km,kmi->mi", observed, cross_moments),
        )
        residuals = observed[:, :, None] * (log_selector - fitted)
        expected_sse = ((residuals @ moments) * residuals).sum() + (
            (design @ posterior_cov) * design
        ).sum()
        effects = coefficients[:, 0]
        factors = coefficients[:, 1:]
        noise_var = max(expected_sse / month_counts.sum(), _MIN_NOISE)
    raise RuntimeError(f"The low-rank fit has not settled after {_MAX_EM_STEPS} steps")
