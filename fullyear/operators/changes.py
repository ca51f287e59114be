"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per inserted, updated or deleted key.

    The output columns are `key`, `outcome` (insert, update or delete), `old_<value>` and
    `<value>`. Old values are null for inserts, and new values are null for deletes.
    """
    before = old_df.select(*key, struct(*value_cols).alias("_old"))
    after = new_df.select(*key, struct(*value_cols).alias("_new"))
    change_type = (
        when(isnull("_old"), "insert")
        .when(isnull("_new"), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, list(key), "full")
        .where(~col("_old").eqNullSafe(col("_new")))
        .select(
            *key,
            change_type.alias("outcome"),
            *(col(f"_old.{name}").alias(f"old_{name}") for name in value_cols),
            "_new.*",
        )
    )
