"""Incremental panel storage that handles late files, corrected files and catalog updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from fullyear.functions.arithmetic import zero_if_null
from fullyear.operators.changes import changed_rows
from fullyear.operators.joins import join_lookup
from fullyear.operators.lines import cast_period, stamp_period
from fullyear.operators.panel import panel_sums
from fullyear.operators.tallies import filter_panel_contributions, aggregate_files
from fullyear.schemas import LINE_FIELDS, PANEL_KEY, PANEL_SCHEMA, PANEL_VALUES, PERIOD
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.tables import StoredTable
from fullyear.workspace import materialize

VERSION_KEY = ("file_name", "received_at")
_CONTRIBUTIONS_SCHEMA = f"file_name string, received_at timestamp, in_force boolean, checksum bigint, {PANEL_SCHEMA}"
_STORED_PANEL_SCHEMA = f"{PANEL_SCHEMA}, n_files bigint"


class PanelStore:
    """An incrementally updated panel, stored in one folder as two tables partitioned by period.

    `shares` holds the contributions of each file version (file name and arrival time). `panel`
    holds the sums and count (`n_files`) of the active versions. An update reads only its input
    lines and the contributions of the affected periods. `shares` is written last, which makes
    updates idempotent: a retry completes an interrupted update and is otherwise a no-op.

    Sales inputs must have `received_at` and contain complete file versions. Methods that update
    the panel return its `changed_rows`.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.settings = settings
        self.shares = StoredTable(
            spark, f"{folder}/shares", PERIOD, _CONTRIBUTIONS_SCHEMA
        )
        self.panel = StoredTable(spark, f"{folder}/panel", PERIOD, _STORED_PANEL_SCHEMA)

    def load(self, sales: DataFrame, catalog: DataFrame) -> None:
        """Overwrite both tables with a full load of the given sales."""
        self.panel.replace(
            _aggregate_contributions(
                self.shares.replace(self._shares_of(sales, catalog))
            )
        )

    def merge(self, sales: DataFrame, catalog: DataFrame) -> DataFrame:
        """Add new and late-arriving files for any period, skipping versions already stored.

        Raises:
            ValueError: If a stored version is resent with different lines. Nothing is written.
        """
        incoming = materialize(self._shares_of(sales, catalog))
        stored = _compute_checksums(self._shares_in_periods_of(incoming), "before")
        matched = materialize(
            _compute_checksums(incoming, "now").join(stored, list(VERSION_KEY))
        )
        if mismatch := matched.where(col("now") != col("before")).first():
            raise ValueError(f"{mismatch.file_name} was merged before with other lines")
        added = materialize(join_lookup(incoming, matched, VERSION_KEY, "anti"))
        periods = self.shares.partitions_of(added)
        old_panel = self.panel.read(periods)
        if periods:
            self.panel.replace_partitions(
                _aggregate_contributions(self.shares.read(periods).unionByName(added))
            )
            self.shares.append(added)
        return changed_rows(
            old_panel, self.panel.read(periods), PANEL_KEY, PANEL_VALUES
        )

    def replace_resent(self, resent_sales: DataFrame, catalog: DataFrame) -> DataFrame:
        """Supersede each file's stored versions with its latest incoming one, if strictly newer."""
        incoming = materialize(self._shares_of(resent_sales, catalog))
        latest_stored = _get_latest_versions(self._shares_in_periods_of(incoming))
        stored = latest_stored.withColumnRenamed("received_at", "stored_at")
        newer_versions = materialize(
            _get_latest_versions(incoming)
            .join(stored, "file_name", "left")
            .where(isnull("stored_at") | (col("received_at") > col("stored_at")))
            .select(*VERSION_KEY)
        )
        added = join_lookup(incoming, newer_versions, VERSION_KEY, "semi")
        periods = self.shares.partitions_of(added)

        replaced_files = newer_versions.select("file_name", lit(True).alias("replaced"))
        existing = (
            join_lookup(
                self.shares.read(periods), replaced_files, ["file_name"], "left"
            )
            .withColumn("in_force", col("in_force") & isnull("replaced"))
            .drop("replaced")
        )
        return self._restate(periods, existing.unionByName(added))

    def reclassify(self, sales: DataFrame, catalog: DataFrame) -> DataFrame:
        """Reaggregate the given sales with a new catalog, for active file versions only."""
        incoming = materialize(self._shares_of(sales, catalog))
        active = (
            self._shares_in_periods_of(incoming)
            .where("in_force")
            .select(*VERSION_KEY)
            .distinct()
        )
        recomputed = materialize(join_lookup(incoming, active, VERSION_KEY, "semi"))
        periods = self.shares.partitions_of(recomputed)
        versions = recomputed.select(*VERSION_KEY).distinct()
        unaffected = join_lookup(
            self.shares.read(periods), versions, VERSION_KEY, "anti"
        )
        return self._restate(periods, unaffected.unionByName(recomputed))

    def unknown_files(self, files: DataFrame) -> DataFrame:
        """Return the period files whose `file_name` has no stored version."""
        stored = self._shares_in_periods_of(cast_period(stamp_period(files)))
        return files.join(stored.select("file_name").distinct(), "file_name", "anti")

    def _shares_in_periods_of(self, df: DataFrame) -> DataFrame:
        """Read the stored contributions for the periods in `df`.

        A file's name determines its period, so no other partition can hold a version of it.
        """
        return self.shares.read(self.shares.partitions_of(df))

    def _shares_of(self, sales: DataFrame, catalog: DataFrame) -> DataFrame:
        hashed = sales.withColumn("checksum", F.hash(*LINE_FIELDS))
        totals = aggregate_files(
            hashed, catalog, self.settings, VERSION_KEY, also_sum=["checksum"]
        )
        return totals.withColumn("in_force", lit(True)).select(
            *self.shares.schema.names
        )

    def _restate(self, periods: set[str], contributions: DataFrame) -> DataFrame:
        old_panel = self.panel.read(periods)
        if periods:
            self.panel.replace_partitions(
                _aggregate_contributions(contributions), periods
            )
            self.shares.replace_partitions(contributions)
        return changed_rows(
            old_panel, self.panel.read(periods), PANEL_KEY, PANEL_VALUES
        )


def _compute_checksums(contributions: DataFrame, output_col: str) -> DataFrame:
    """Sum line hashes per file version, for a checksum independent of line order and catalog."""
    return contributions.groupBy(*VERSION_KEY).agg(F.sum("checksum").alias(output_col))


def _get_latest_versions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("file_name").agg(
        F.max("received_at").alias("received_at")
    )


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    return (
        filter_panel_contributions(contributions.where("in_force"))
        .groupBy(*PANEL_KEY)
        .agg(*panel_sums(), count("*").alias("n_files"))
    )


def merge_report(panel: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every row of a merged panel with its `added_lines` and merge `outcome`."""
    added_lines = col("n_lines") - zero_if_null("old_n_lines")
    deltas = changes.select(*PANEL_KEY, added_lines.alias("added_lines"), "outcome")
    return (
        panel.select(*PANEL_KEY, *PANEL_VALUES)
        .join(deltas, list(PANEL_KEY), "left")
        .fillna({"added_lines": 0, "outcome": "keep"})
    )
