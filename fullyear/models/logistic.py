"""Estimate probabilities with Spark ML logistic regression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

_L2_PENALTY = 1e-5


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of `label` as a column expression.

    Features must be non-null. If `examples` is empty or has only one label value, return the
    Laplace-smoothed base rate.
    """
    training_df = examples.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )
    n_examples, n_positive = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        return lit((n_positive + 1) / (n_examples + 2))
    # With a dozen features, iteratively reweighted least squares (IRLS) needs far fewer passes over
    # the data than gradient-based solvers.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-4
    ).fit(training_df)
    terms = (
        float(coef) * col(name) for coef, name in zip(model.coefficients, feature_cols)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
