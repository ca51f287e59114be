"""Filter documents by their perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from fullyear.llm.kneser_ney import fit_kneser_ney, compute_perplexities, text_fold
from fullyear.llm.tables import text_or_empty, row_struct
from fullyear.operators.joins import join_lookup
from fullyear.operators.ordering import exact_quantiles
from fullyear.workspace import materialize, store


def evaluate_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    min_trusted_docs: int = 20,
) -> DataFrame:
    """Score each document by perplexity and flag whether it passes its language's threshold.

    A Kneser-Ney model is cross-fitted on all documents whose `doc_id` is in `trusted_ids`, so every
    document, trusted or not, is scored by a model that was not trained on it. A language's
    threshold is the exact `quantile` of the perplexities of all its trusted documents, so roughly
    that fraction of clean text is kept. The threshold is inclusive.

    Null is treated as a separate language. Languages with fewer than `min_trusted_docs` trusted
    documents fall back to the quantile over all languages. If there are no trusted documents, there
    is no threshold. A null, empty or blank text has no perplexity and is rejected. Duplicate rows
    get identical results, rows with a null id are evaluated normally, and other columns are
    ignored. Texts are never truncated, and empty input produces empty output.

    Returns:
        One row per input row: `doc_id`, `lang`, `perplexity`, `threshold`, `keep` and `row_key`.
    """
    trusted_ids = materialize(trusted_ids.select("doc_id").distinct())
    keyed_df = documents.select("doc_id", "lang", "text", _row_key())
    scores = store(
        _cross_fit_perplexities(
            keyed_df, join_lookup(keyed_df, trusted_ids, ["doc_id"], "semi")
        )
    )
    scored_df = store(keyed_df.drop("text").join(scores, "row_key", "left"))

    lang_scope = text_or_empty("lang").alias("scope")
    trusted_df = join_lookup(
        scored_df.dropna(subset="perplexity"), trusted_ids, ["doc_id"], "semi"
    )
    # Also add each document to a null scope, which gives the global threshold across languages.
    scoped_df = trusted_df.withColumn("scope", explode(array(lang_scope, lit(None))))
    quantile_specs = {"threshold": ("perplexity", quantile)}
    thresholds = materialize(exact_quantiles(scoped_df, ["scope"], quantile_specs))
    global_row = thresholds.where(isnull("scope")).first()
    lang_thresholds = thresholds.where(col("n_values") >= min_trusted_docs).select(
        "scope", "threshold"
    )

    fallback = lit(global_row.threshold if global_row else None).cast("double")
    keep = coalesce(col("perplexity") <= col("threshold"), isnotnull("perplexity"))
    return (
        join_lookup(
            scored_df.select("*", lang_scope), lang_thresholds, ["scope"], "left"
        )
        .withColumn("threshold", coalesce("threshold", fallback))
        .select(
            "doc_id", "lang", "perplexity", "threshold", keep.alias("keep"), "row_key"
        )
    )


def drop_low_quality(
    documents: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    rejected_df = evaluate_quality(documents, trusted_ids, quantile).where(~col("keep"))
    keyed_df = documents.select(_row_key(), row_struct(documents).alias("row"))
    accepted_df = join_lookup(
        keyed_df, rejected_df.select("row_key").distinct(), ["row_key"], "anti"
    )
    return accepted_df.select("row.*")


def _cross_fit_perplexities(documents: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Score each of two folds with a model fit on the other, storing one model at a time."""
    fold, scores = text_fold(2), []
    for fold_id in (0, 1):
        model = fit_kneser_ney(trusted_df.where(fold != fold_id))
        scores.append(
            compute_perplexities(documents.where(fold == fold_id), model, "row_key")
        )
        model.discard()
    return DataFrame.union(*scores)


def _row_key() -> Column:
    """Build a hash key that distinguishes rows even when their ids are null or duplicated."""
    return xxhash64("doc_id", text_or_empty("lang"), text_or_empty()).alias("row_key")
