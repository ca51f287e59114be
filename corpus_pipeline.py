"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage, which
is written to Parquet in between. `sf_dir` is the directory containing `documents` and `labels`.

The first stage drops null or empty texts and fills in a null `lang`. The third keeps one row per
duplicated id; rows with a null id are never treated as duplicates. Long texts are not truncated,
and ties are broken by the smaller id. Extra columns of any name pass through all stages but the
last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fullyear.llm.language_id import drop_unidentified, fit_language_identifier
from fullyear.llm.near_duplicates import drop_near_duplicates
from fullyear.llm.quality import drop_low_quality
from fullyear.llm.queries import packing_plan, read_table, trusted_ids
from fullyear.workspace import store


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the corpus languages."""
    return drop_unidentified(docs, fit_language_identifier(docs))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is worse than that of nearly all trusted documents."""
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    return packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("quality", quality),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the output of the final stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
