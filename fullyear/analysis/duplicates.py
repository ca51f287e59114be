"""Detection of duplicate sales caused by redelivered files and renumbered outlets.

Both checks avoid pairwise comparison. Each file or basket is reduced to a fingerprint, and records
that share a fingerprint are linked to the first record in their group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    when,
)

from fullyear.functions.arithmetic import total
from fullyear.functions.fingerprints import multiset_fingerprint, set_signature
from fullyear.functions.periods import is_period_file
from fullyear.operators.components import connected_components
from fullyear.operators.joins import join_lookup
from fullyear.operators.lines import (
    cast_period,
    filter_valid_lines,
    normalize_codes,
    stamp_period,
)
from fullyear.schemas import LINE_FIELDS, MEASURES, PERIOD
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize

BASKET = ("outlet_id", *PERIOD)
BASKET_ITEM_COLUMNS = ("product_code", *MEASURES)
MIN_BASKET_SIZE = 5

_DEDUP_KEY = (*PERIOD, "fingerprint")


def copied_files(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find period files whose raw lines duplicate those of an earlier file for the same period."""
    files = (
        lines.where(is_period_file("file_name", settings.max_period))
        .groupBy("file_name")
        .agg(
            multiset_fingerprint(*LINE_FIELDS).alias("fingerprint"),
            F.min("received_at").alias("received_at"),
            count("*").alias("n_lines"),
            total("revenue").alias("revenue"),
        )
    )
    duplicates = find_duplicates_by_fingerprint(cast_period(stamp_period(files)))
    return duplicates.select("file_name", "original_name", "n_lines", "revenue")


def find_duplicates_by_fingerprint(files: DataFrame) -> DataFrame:
    """Find duplicate files by period and `fingerprint`, with the earliest as `original_name`."""
    earliest_file = F.min(struct("received_at", "file_name"))["file_name"]
    return (
        _match_duplicates_to_first(materialize(files), earliest_file)
        .where(col("file_name") != col("first"))
        .withColumnRenamed("first", "original_name")
    )


def linked_outlet_ids(
    sales: DataFrame,
    year: str,
    settings: Settings = DEFAULTS,
    min_basket_size: int = MIN_BASKET_SIZE,
) -> DataFrame:
    """Group the ids of renumbered outlets, which report their cutover month under both ids.

    Two ids are linked if in some period they sold the same set of at least `min_basket_size`
    distinct (code, units, revenue) triples; links are transitive. Each outlet is returned with its
    group's smallest id, the group size, and the number of months of `year` that the group covers.
    """
    valid_lines = filter_valid_lines(sales, settings).select(
        *BASKET, *BASKET_ITEM_COLUMNS
    )
    signatures = materialize(
        normalize_codes(valid_lines)
        .groupBy(*BASKET, is_complete_basket_item().alias("is_basket"))
        .agg(
            set_signature(*BASKET_ITEM_COLUMNS).alias("fingerprint"),
            count("*").alias("n_lines"),
        )
    )
    outlet_roots = resolve_outlet_roots(
        valid_lines, signatures.where("is_basket"), min_basket_size
    )

    outlets = materialize(
        signatures.groupBy("outlet_id")
        .agg(collect_set(when(col("year") == year, col("month"))).alias("months"))
        .join(outlet_roots, "outlet_id", "left")
        .select("outlet_id", coalesce("root", "outlet_id").alias("group_id"), "months")
    )
    groups = (
        outlets.select(
            "group_id", posexplode_outer("months").alias("position", "month")
        )
        .groupBy("group_id")
        .agg(
            count_if(isnull("position") | (col("position") == 0)).alias("group_size"),
            count_distinct("month").alias("group_months"),
        )
    )
    return join_lookup(outlets.drop("months"), groups, ["group_id"]).select(
        "outlet_id", "group_id", "group_size", "group_months"
    )


def is_complete_basket_item() -> Column:
    """Check that all columns used to compare baskets are non-null."""
    return isnotnull("product_code") & isnotnull("units") & isnotnull("revenue")


def resolve_outlet_roots(
    valid_lines: DataFrame,
    signatures: DataFrame,
    min_basket_size: int = MIN_BASKET_SIZE,
) -> DataFrame:
    """Map each `outlet_id` linked to a smaller id to `root`, the smallest id in its component.

    `signatures` holds each basket's `n_lines` and its `set_signature` as `fingerprint`. Only the
    few baskets that share a signature are read from `valid_lines` and compared in full.
    """
    eligible = signatures.where(col("n_lines") >= min_basket_size)
    candidates = _match_duplicates_to_first(eligible, F.min("outlet_id")).select(
        *BASKET
    )
    lines = valid_lines.where(is_complete_basket_item()).select(
        *BASKET, *BASKET_ITEM_COLUMNS
    )
    baskets = materialize(
        normalize_codes(join_lookup(lines, candidates, BASKET, "semi"))
        .distinct()
        .groupBy(*BASKET)
        .agg(multiset_fingerprint(*BASKET_ITEM_COLUMNS).alias("fingerprint"))
        .where(col("fingerprint.n_rows") >= min_basket_size)
    )
    edges = _match_duplicates_to_first(baskets, F.min("outlet_id")).select(
        col("outlet_id").alias("node"), col("first").alias("root")
    )
    return connected_components(edges).withColumnRenamed("node", "outlet_id")


def _match_duplicates_to_first(df: DataFrame, first_agg: Column) -> DataFrame:
    """Return rows sharing a period and fingerprint, with their group's `first_agg` as `first`."""
    groups = df.groupBy(*_DEDUP_KEY).agg(
        first_agg.alias("first"), count("*").alias("n_equal")
    )
    return join_lookup(df, groups.where(col("n_equal") > 1), _DEDUP_KEY)
