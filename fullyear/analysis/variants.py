"""Variants of the annual estimate for other time spans, grains and inputs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lpad,
    sequence,
    when,
    year,
)

from fullyear.functions.arithmetic import measure_totals, ratio, sum_or_zero, total
from fullyear.functions.periods import MONTHS_PER_YEAR, period_label
from fullyear.operators.estimates import (
    ESTIMATES,
    Estimation,
    annual_estimates,
    attach_profile,
    estimate,
)
from fullyear.operators.joins import join_lookup, repartition_before_explode
from fullyear.operators.lines import counted_lines, filter_product_lines
from fullyear.operators.ordering import max_group_size, sketch_accuracy
from fullyear.operators.panel import line_sums, monthly_sales, filter_calendar_months
from fullyear.operators.profile import median_indices, normalize_profile
from fullyear.operators.series import (
    INDICES,
    complete_series_indices,
    conditional_indices,
    drop_missing_indices,
)
from fullyear.schemas import MEASURE_TYPE, MEASURES, PANEL_KEY, PROFILE_KEY, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize, materialize_partitioned


def rolling_year_estimates(
    panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate moving annual totals by `span_end`, with a separate profile per twelve-month span.

    A span ends in each panel month that has eleven months of history before it. The panel is
    repartitioned by outlet once, and the profile and estimate windows both reuse that partitioning.
    Each row is exploded into its twelve candidate spans afterwards, to avoid shuffling the copies.
    """
    monthly = filter_calendar_months(panel).select(
        *SERIES_KEY, "month", "running_month", *MEASURES
    )
    partitioned = materialize_partitioned(
        repartition_before_explode(monthly, "outlet_id")
    )
    # Safe to collect: two-digit years allow at most 1,200 distinct months.
    months = sorted(partitioned.agg(collect_set("running_month")).first()[0])
    valid_ends = [month for month in months if month >= months[0] + MONTHS_PER_YEAR - 1]
    candidate_ends = sequence(
        "running_month", col("running_month") + MONTHS_PER_YEAR - 1
    )
    exploded = partitioned.select(
        explode(candidate_ends).alias("span_end"), *SERIES_KEY, "month", *MEASURES
    )
    spans = exploded.where(col("span_end").isin(valid_ends))
    span_key = ["span_end"]
    group_bound = max_group_size(partitioned, ["product_class", "running_month"])
    # Each task sees many groups with few values each, so a high-accuracy sketch would be as large
    # as the data itself.
    accuracy = sketch_accuracy(group_bound / max(partitioned.rdd.getNumPartitions(), 1))
    indexed = conditional_indices(spans, settings, span_key)
    medians = median_indices(
        indexed, span_key, group_bound=group_bound, accuracy=accuracy
    )
    estimates = annual_estimates(
        spans, normalize_profile(medians, settings, span_key), settings, span_key
    )
    return estimates.withColumn("span_end", period_label("span_end"))


def year_to_date_projection(
    ytd_panel: DataFrame, profile: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project full-year totals from a year-to-date panel using an earlier year's profile.

    An outlet may have as many missing months to date as `min_months` allows for a full season.
    """
    ytd_panel = materialize(ytd_panel)
    n_ytd_months = ytd_panel.select("month").distinct().count()
    max_missing_months = max(settings.season_length - settings.min_months, 0)
    ytd_settings = replace(
        settings, min_months=max(n_ytd_months - max_missing_months, 1)
    )
    return annual_estimates(ytd_panel, profile, ytd_settings)


def expected_months(estimation: Estimation, months: Sequence[int]) -> DataFrame:
    """Allocate each estimate to `months` using the seasonal profile, as `*_expected` columns."""
    series_months = estimation.estimates.select(
        *SERIES_KEY, *ESTIMATES, explode(lit(list(months))).alias("month")
    )
    season_length = estimation.settings.season_length
    return attach_profile(series_months, estimation.profile).select(
        *SERIES_KEY,
        "month",
        *(
            (col(f"{m}_estimate") * col(f"{m}_index") / season_length).alias(
                f"{m}_expected"
            )
            for m in MEASURES
        ),
    )


def impute_missing_months(estimation: Estimation) -> DataFrame:
    """Fill the gaps in each series, labeling every month 'observed', 'imputed' or 'missing'."""
    expected = expected_months(
        estimation, range(1, estimation.settings.season_length + 1)
    )
    observed = estimation.panel.select(*SERIES_KEY, "month", *MEASURES)
    kind = (
        when(coalesce(*MEASURES).isNotNull(), "observed")
        .when(coalesce(*(f"{m}_expected" for m in MEASURES)).isNotNull(), "imputed")
        .otherwise("missing")
    )
    return expected.join(observed, [*SERIES_KEY, "month"], "left").select(
        *SERIES_KEY,
        "month",
        kind.alias("kind"),
        *(coalesce(col(m).cast("double"), f"{m}_expected").alias(m) for m in MEASURES),
    )


def product_seasonal_profiles(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a seasonal profile for each product that at least one outlet sold all year."""
    product_panel = (
        filter_product_lines(sales, settings)
        .groupBy("outlet_id", col("product_code").alias("product_class"), "month")
        .agg(*measure_totals())
    )
    indexed = drop_missing_indices(complete_series_indices(product_panel, settings))
    medians = median_indices(materialize(indexed.select(*PROFILE_KEY, *INDICES)))
    return normalize_profile(medians, settings).select(
        col("product_class").alias("product_code"), "month", "n_series", *INDICES
    )


def product_annual_estimates(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute product-level annual estimates in a single scan of one year's sales.

    A product with no sales in a reported month is a true zero, so it uses its series' weight.
    """
    grouping_sets = [PANEL_KEY, (*SERIES_KEY, "product_code")]
    totals = materialize(
        counted_lines(sales, catalog, settings)
        .groupingSets(list(map(list, grouping_sets)), *PANEL_KEY, "product_code")
        .agg(*line_sums(col("n_listings")))
    )
    product_totals = totals.where(isnotnull("product_code"))
    estimation = estimate(
        totals.where(isnull("product_code")).drop("product_code"), settings
    )
    weights = estimation.estimates.select(
        *SERIES_KEY,
        *(
            when(isnotnull(f"{m}_estimate"), col(f"{m}_weight")).alias(f"{m}_weight")
            for m in MEASURES
        ),
    )
    annualized = {m: ratio(m, f"{m}_weight", settings.season_length) for m in MEASURES}
    return (
        join_lookup(product_totals, weights, SERIES_KEY)
        .groupBy("product_class", "product_code")
        .agg(
            count("*").alias("n_outlets"),
            *(total(m).alias(f"{m}_observed") for m in MEASURES),
            *(sum_or_zero(annualized[m]).alias(f"{m}_estimate") for m in MEASURES),
        )
    )


def panel_from_dated_facts(facts: DataFrame, product_classes: DataFrame) -> DataFrame:
    """Build a panel from a warehouse fact table instead of delivered files.

    Args:
        facts: `outlet_id`, `product_code`, `sold_on` (a date or timestamp), `units` and `revenue`
            of any numeric type. Non-finite or out-of-range measures are treated as 0.
        product_classes: One row per `product_code`, with its `product_class`.
    """
    lines = facts.dropna(subset=["outlet_id", "sold_on"]).select(
        "outlet_id",
        "product_code",
        lpad((year("sold_on") % 100).cast("string"), 2, "0").alias("year"),
        F.month("sold_on").alias("month"),
        *(col(measure).try_cast(MEASURE_TYPE).alias(measure) for measure in MEASURES),
    )
    class_lookup = product_classes.select("product_code", "product_class").dropna()
    return monthly_sales(join_lookup(lines, class_lookup, ["product_code"]))
