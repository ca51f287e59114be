"""Streaming jobs for deduplication, late-arrival metrics and sessionization of deliveries."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    isnotnull,
    lag,
    lit,
    rand,
    struct,
    unix_micros,
    when,
    window,
    xxhash64,
)

from fullyear.functions.arithmetic import measure_totals, sum_or_zero, total
from fullyear.functions.periods import SECONDS_PER_DAY, is_numeric_year, period_end
from fullyear.operators.joins import max_bloom_filter_words, apply_bloom_filter
from fullyear.operators.lines import filter_valid_lines, normalize_codes, period_sales
from fullyear.schemas import LINE_FIELDS_SCHEMA, PERIOD, TOTAL_TYPE
from fullyear.session import GROUP_ROWS
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.published import PublishedTable
from fullyear.sources.tables import StoredTable
from fullyear.streaming.job import StreamJob
from fullyear.workspace import discard, materialize, get_materialized_size, store

_OUTLET_PERIOD_KEY = (*PERIOD, "outlet_id")
_LINES_PER_TASK = 500_000
# A Bloom filter with this many words per line has a false positive rate of about one in a million.
_SPARSE_FILTER_WORDS = 100
# Expected sample count for a line whose duplicates fill one task, and the count that signals skew.
_EXPECTED_SIGHTINGS, _LEAST_SIGHTINGS = 16, 4
_MICROS_PER_DAY = SECONDS_PER_DAY * 10**6
# Windows are aligned to the Unix epoch, a Thursday, regardless of the session time zone.
_WEEK_START_OFFSET = "4 days"
_SLOTS_SCHEMA = (
    "outlet_id bigint, slot timestamp, n_lines bigint, "
    f"first_at timestamp, last_at timestamp, revenue {TOTAL_TYPE}"
)


def deduplicate_lines(
    lines: DataFrame, output: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Append valid lines to the `lines` table, dropping duplicates however late they arrive.

    Each batch is deduplicated against the matching period partitions of the target table. Using a
    state store instead would require retaining every historical line indefinitely.
    """
    schema = f"year string, month int, {LINE_FIELDS_SCHEMA}"
    spark = lines.sparkSession
    table = StoredTable(
        spark, f"{output}/lines", PERIOD, schema, rebalance=False, sort_by=["outlet_id"]
    )

    def append_new_lines(batch: DataFrame) -> None:
        batch = store(batch)
        counts = _count_lines(batch)
        if periods := table.partitions_of(counts):
            table.append(get_new_lines(table.read(periods), batch, counts))
        discard(batch)

    valid = normalize_codes(filter_valid_lines(period_sales(lines, settings), settings))
    return StreamJob(
        valid.select(*table.schema.names),
        "append",
        append_new_lines,
        table.read,
        output,
    )


def get_new_lines(
    stored: DataFrame, batch: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return the distinct lines not yet in `stored`, range-partitioned by period and outlet.

    The scan skips row groups outside the batch's outlet range, and a size-bounded Bloom filter
    prunes stored lines that are not in the batch. If the batch is too large for that, the filter is
    keyed on outlet and period instead. The remaining rows are shuffled once, with the task count
    scaled to their size.

    `stored` is scanned once. Pass `_count_lines(batch)` as `counts` if it is already computed.
    """
    counts = _count_lines(batch) if counts is None else counts
    aggregates = sum_or_zero("count"), F.min("outlet_id"), F.max("outlet_id")
    n_rows, *bounds = counts.agg(*aggregates).first()
    n_words = max_bloom_filter_words(batch.sparkSession)
    dedup_key = list(dict.fromkeys([*_OUTLET_PERIOD_KEY, *batch.columns]))
    keys, on = (batch, dedup_key) if n_rows <= n_words else (counts, _OUTLET_PERIOD_KEY)
    candidates = apply_bloom_filter(
        stored.where(col("outlet_id").between(*bounds)), keys, on
    )
    if n_rows * _SPARSE_FILTER_WORDS <= n_words:
        # False positives are rare and each line has at most one stored match, so skip the count.
        n_candidates = n_rows
    else:
        candidates = materialize(candidates)
        n_candidates = get_materialized_size(candidates).n_rows
        # With many near-empty partitions, the range partitioner would sample the large ones twice.
        candidates = candidates.coalesce(_get_task_count(n_candidates))
    n_tasks = _get_task_count(n_rows + n_candidates)
    if n_tasks > 1 and _has_duplicate_skew(counts):
        batch = batch.distinct()
    return (
        batch.withColumn("is_new", lit(True))
        .unionByName(candidates.withColumn("is_new", lit(False)))
        .repartitionByRange(n_tasks, *dedup_key)
        .groupBy(*batch.columns)
        .agg(every("is_new").alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def _count_lines(batch: DataFrame) -> DataFrame:
    """Count lines per outlet and period, collecting all batch planning statistics in one scan.

    A small sample of lines is counted separately, grouped by row hash in the `sampled` column.
    """
    fraction = min(_EXPECTED_SIGHTINGS / GROUP_ROWS.of(batch.sparkSession), 1.0)
    sample_hash = when(rand(seed=0) < fraction, xxhash64(*batch.columns))
    keys = batch.select(*_OUTLET_PERIOD_KEY, sample_hash.alias("sampled"))
    return materialize(keys.groupBy(*keys.columns).count())


def _has_duplicate_skew(counts: DataFrame) -> bool:
    """Return whether the sample suggests that any line has too many duplicates for one task."""
    sample_counts = counts.where(isnotnull("sampled"))
    return not sample_counts.where(col("count") >= _LEAST_SIGHTINGS).isEmpty()


def _get_task_count(n_lines: int) -> int:
    return max(math.ceil(n_lines / _LINES_PER_TASK), 1)


def outlet_month_totals(sales: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by outlet and period, without joining the catalog."""
    return sales.groupBy("outlet_id", *PERIOD).agg(
        count("*").alias("n_lines"), *measure_totals()
    )


def arrival_lateness(
    lines: DataFrame, output: str, settings: Settings = DEFAULTS, grace_days: int = 14
) -> StreamJob:
    """Publish total and late line counts and revenue per arrival week and period to `weeks`.

    A line is late if it arrives at least `grace_days` after its period ends. Weeks start on Monday,
    in UTC.
    """
    is_late = (
        _micros_between(period_end(), "received_at") >= grace_days * _MICROS_PER_DAY
    )
    week = window("received_at", "7 days", startTime=_WEEK_START_OFFSET)
    weekly_totals = (
        period_sales(lines, settings)
        .where(is_numeric_year())
        .withColumn("is_late", is_late)
        .groupBy(week["start"].alias("week_start"), *PERIOD)
        .agg(
            count("*").alias("n_lines"),
            total("revenue").alias("revenue"),
            count_if("is_late").alias("n_late"),
            total(when(col("is_late"), col("revenue"))).alias("late_revenue"),
        )
    )
    table = PublishedTable(lines.sparkSession, f"{output}/weeks")
    return StreamJob(weekly_totals, "complete", table.publish, table.read, output)


def reporting_sessions(
    lines: DataFrame, output: str, settings: Settings = DEFAULTS, max_gap_days: int = 45
) -> StreamJob:
    """Sessionize each outlet's deliveries, splitting on gaps longer than `max_gap_days`.

    Lines are bucketed into tumbling windows (slots) of that length, so no session boundary can fall
    between lines in the same slot. State is one row per outlet and slot, pre-aggregated before the
    shuffle. Each batch appends only its updated slots to the `slots` table, and sessions are built
    on read from the latest version of each slot.
    """
    slot = window("received_at", f"{max_gap_days} days")["start"].alias("slot")
    slots = (
        filter_valid_lines(period_sales(lines, settings), settings)
        .groupBy("outlet_id", slot)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("n_lines"),
            total("revenue").alias("revenue"),
        )
    )
    table = StoredTable(lines.sparkSession, f"{output}/slots", schema=_SLOTS_SCHEMA)

    def read_sessions() -> DataFrame:
        # A slot's line count only increases, so the version with the highest count is the latest.
        latest = F.max(struct("n_lines", "first_at", "last_at", "revenue")).alias(
            "newest"
        )
        current = (
            table.read()
            .repartition("outlet_id")
            .groupBy("outlet_id", "slot")
            .agg(latest)
        )
        return _merge_slots_into_sessions(
            current.select("outlet_id", "newest.*"), max_gap_days
        )

    return StreamJob(slots, "update", table.append, read_sessions, output)


def _merge_slots_into_sessions(slots: DataFrame, max_gap_days: int) -> DataFrame:
    outlet_window = Window.partitionBy("outlet_id").orderBy("first_at")
    gap_micros = _micros_between(lag("last_at").over(outlet_window), "first_at")
    return (
        slots.withColumn("breaks", gap_micros > max_gap_days * _MICROS_PER_DAY)
        .withColumn("spell", count_if("breaks").over(outlet_window))
        .groupBy("outlet_id", "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_lines").alias("n_lines"),
            total("revenue").alias("revenue"),
        )
        .drop("spell")
    )


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
