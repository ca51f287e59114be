"""Estimates after fixing detected data quality issues, and the impact of each cleaning step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from fullyear.analysis.duplicates import (
    BASKET,
    BASKET_ITEM_COLUMNS,
    find_duplicates_by_fingerprint,
    is_complete_basket_item,
    resolve_outlet_roots,
)
from fullyear.functions.arithmetic import sum_or_zero, total
from fullyear.functions.fingerprints import (
    multiset_fingerprint,
    merge_multiset_fingerprints,
    merge_set_signatures,
    set_signature,
)
from fullyear.functions.text import source_matches
from fullyear.operators.catalog import catalog_listings
from fullyear.operators.estimates import ESTIMATES, OBSERVED, estimate
from fullyear.operators.joins import join_lookup
from fullyear.operators.lines import join_by_code, filter_valid_lines, period_sales
from fullyear.operators.panel import consolidate_panel, line_sums, union_batches
from fullyear.schemas import MEASURES, PANEL_VALUES, PERIOD
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize

CLEANING_STEPS = ("none", "copied_files", "repeated_listings", "renumbered_outlets")


def build_cleaned_panels(
    lines: DataFrame, catalog: DataFrame, year: str, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the panel for `year` after each of the `CLEANING_STEPS`, applied cumulatively.

    Duplicate files are dropped. Each sale is counted once, in the class where its product has the
    most listings, with ties broken by class name. A renumbered outlet is mapped to its smallest id,
    and a month reported under several ids is deduplicated by keeping the highest revenue.

    The lines are scanned twice: for all sums and fingerprints, then for the few candidate baskets.
    """
    sales = period_sales(lines, settings, [year])
    partials = materialize(_partial_aggregates(sales, catalog, settings))
    files = partials.groupBy("file_name", *PERIOD).agg(
        merge_multiset_fingerprints("as_written").alias("fingerprint"),
        F.min("received_at").alias("received_at"),
    )
    duplicate_files = find_duplicates_by_fingerprint(files).select(
        "file_name", lit(True).alias("is_copy")
    )
    signatures = (
        partials.where(col("is_kept") & col("is_basket"))
        .groupBy(*BASKET)
        .agg(
            merge_set_signatures("outline").alias("fingerprint"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    outlet_roots = resolve_outlet_roots(filter_valid_lines(sales, settings), signatures)

    classified = (
        join_lookup(partials.where("is_kept"), duplicate_files, ["file_name"], "left")
        .select("*", posexplode("listings").alias("preference", "listing"))
        .select("*", "listing.*")
    )
    deduplicated = classified.where(isnull("is_copy"))
    weighted_values = {name: col(name) * col("n_listings") for name in PANEL_VALUES}
    single_listing_panel = consolidate_panel(deduplicated.where(col("preference") == 0))
    panels = (
        consolidate_panel(classified.withColumns(weighted_values)),
        consolidate_panel(deduplicated.withColumns(weighted_values)),
        single_listing_panel,
        _merge_outlets(single_listing_panel, outlet_roots),
    )
    return dict(zip(CLEANING_STEPS, panels))


def _partial_aggregates(
    sales: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Pre-aggregate sums and fingerprints per file and outlet, at the grain all steps can share."""
    listing = struct(-col("n_listings"), "product_class", "n_listings")
    products = (
        catalog_listings(catalog, settings)
        .groupBy("product_code")
        .agg(sort_array(collect_list(listing)).alias("listings"))
    )
    is_valid = source_matches(settings.source_pattern) & isnotnull("outlet_id")
    group_columns = (
        is_valid.alias("is_kept"),
        is_complete_basket_item().alias("is_basket"),
        "listings",
    )
    return (
        join_by_code(
            sales.withColumn("written_code", col("product_code")), products, "left"
        )
        .groupBy("file_name", *BASKET, *group_columns)
        .agg(
            *line_sums(lit(1)),
            F.min("received_at").alias("received_at"),
            multiset_fingerprint(
                "outlet_id", "written_code", "source", *MEASURES
            ).alias("as_written"),
            set_signature(*BASKET_ITEM_COLUMNS).alias("outline"),
        )
    )


def _merge_outlets(panel: DataFrame, outlet_roots: DataFrame) -> DataFrame:
    max_revenue_row = F.max(struct("revenue", "units", "n_lines"))
    return (
        join_lookup(panel, outlet_roots, ["outlet_id"], "left")
        .groupBy(
            coalesce("root", "outlet_id").alias("outlet_id"), "product_class", *PERIOD
        )
        .agg(*(max_revenue_row[name].alias(name) for name in PANEL_VALUES))
    )


def cleaned_estimates(
    lines: DataFrame, catalog: DataFrame, year: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the estimates for `year` with all cleaning steps applied."""
    panels = build_cleaned_panels(lines, catalog, year, settings)
    return estimate(panels[CLEANING_STEPS[-1]], settings).estimates


def cleaning_waterfall(
    lines: DataFrame, catalog: DataFrame, year: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return market totals per class after each cleaning step, refitting the profile each time."""
    panels = build_cleaned_panels(lines, catalog, year, settings)
    combined_panels = union_batches(
        *(
            panel.withColumn("step", lit(step))
            for step, panel in enumerate(panels.values())
        )
    )
    step_name = get(lit(list(CLEANING_STEPS)), "step").alias("repair")
    estimates = estimate(combined_panels, settings, span=["step"]).estimates
    return estimates.groupBy("step", step_name, "product_class").agg(
        count("*").alias("n_outlets"),
        count("revenue_estimate").alias("n_estimated"),
        *(total(name).alias(name) for name in OBSERVED),
        *(sum_or_zero(name).alias(name) for name in ESTIMATES),
    )
