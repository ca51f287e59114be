"""The persisted catalog and its per-release change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnotnull,
    lit,
    repeat,
    sort_array,
)

from fullyear.operators.catalog import classify_catalog
from fullyear.operators.changes import changed_rows
from fullyear.operators.joins import join_lookup
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.tables import StoredTable
from fullyear.workspace import materialize, get_materialized_size


class CatalogStore:
    """The `catalog` table and its `changes` log, which is partitioned by replaced edition."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.settings = settings
        self.catalog = StoredTable(spark, f"{folder}/catalog")
        self.changes = StoredTable(spark, f"{folder}/changes", ["replaced_edition"])

    def load(self, catalog: DataFrame) -> None:
        """Initialize the stored catalog from `catalog`, overwriting any existing rows."""
        self.catalog.replace(self._usable_rows(catalog))

    def merge_release(self, release: DataFrame) -> DataFrame:
        """Merge a full release into the catalog; log and return the `diff_catalogs` result."""
        old = self.catalog.read()
        new = self._usable_rows(release)
        changes = materialize(diff_catalogs(old, new))
        if get_materialized_size(changes).n_rows == 0:
            return changes
        # Write the log first so that no change is ever applied without being logged.
        log_entries = changes.withColumn(
            "replaced_edition", lit(self.catalog.edition())
        )
        self.changes.replace_partitions(log_entries)
        unchanged = join_lookup(old, changes, ["product_code"], "anti")
        self.catalog.replace(
            unchanged.union(join_lookup(new, changes, ["product_code"], "semi"))
        )
        return changes

    def _usable_rows(self, catalog: DataFrame) -> DataFrame:
        classified = classify_catalog(catalog, self.settings)
        return classified.where(isnotnull("product_code")).select(
            "product_code", "type_code"
        )


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the product codes that were added or removed, or whose types changed.

    A code's types are encoded as its sorted type letters, including duplicates ('EEX'), because a
    duplicate catalog entry also changes the panel.
    """
    changes = changed_rows(
        _types_by_code(old), _types_by_code(new), ["product_code"], ["types"]
    )
    return changes.withColumnRenamed("types", "new_types")


def _types_by_code(catalog: DataFrame) -> DataFrame:
    repeated_type = repeat("type_code", col("count").cast("int"))
    return (
        catalog.groupBy("product_code", "type_code")
        .count()
        .groupBy("product_code")
        .agg(array_join(sort_array(collect_list(repeated_type)), "").alias("types"))
    )
