"""DataFrame and column helpers shared by several operators."""

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    min_by,
    struct,
)

from fullyear.operators.joins import join_lookup
from fullyear.workspace import materialize, get_materialized_size

ColumnStream = Iterator[pa.Array]
BatchStream = Iterator[pa.RecordBatch]


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def array_literal(values: list, column_type: str) -> Column:
    """Build an array literal from JSON, avoiding the JVM calls that `lit` makes per element."""
    return from_json(lit(json.dumps(values)), column_type)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(named(name).cast("string"), lit(""))


def row_struct(df: DataFrame) -> Column:
    """Wrap all columns in a struct to avoid name collisions with temporary columns."""
    return struct(*map(named, df.columns))


def map_arrow_column(
    func: Callable[[ColumnStream], ColumnStream], input_col: Column, return_type: str
) -> Column:
    """Apply `func` to a column as an iterator Arrow UDF. It must produce one value per row."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(columns)

    # Spark would inline a deterministic UDF into every filter on its result and re-evaluate it.
    return arrow_udf(apply, return_type).asNondeterministic()(input_col)


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the row with the smallest `order_by` for each `key`, dropping rows with a null key.

    If there are no duplicates, only the key column is shuffled.
    """
    df = df.where(isnotnull(key))
    key_counts = df.groupBy(col(key).alias("key")).count()
    duplicate_keys = materialize(key_counts.where(col("count") > 1).select("key"))
    if not get_materialized_size(duplicate_keys).n_rows:
        return df
    keyed_df = df.select(
        col(key).alias("key"),
        row_struct(df).alias("row"),
        struct(order_by).alias("order"),
    )
    deduplicated_df = (
        join_lookup(keyed_df, duplicate_keys, ["key"], "semi")
        .groupBy("key")
        .agg(min_by("row", "order").alias("row"))
    )
    unique_df = join_lookup(keyed_df, duplicate_keys, ["key"], "anti")
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))
