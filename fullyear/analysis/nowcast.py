"""Nowcast of recent monthly totals, adjusted for late-arriving files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, product, when

from fullyear.functions.arithmetic import ratio, total
from fullyear.functions.periods import period_label, timestamp_to_month_index
from fullyear.operators.panel import filter_calendar_months
from fullyear.workspace import materialize


def late_sales_nowcast(classified_lines: DataFrame) -> DataFrame:
    """Project each month's final revenue from how much older months grew after the same `age`.

    Uses the chain-ladder method. A line's delay is the number of calendar months from its period to
    its arrival, at least 1. Each delay's development factor is estimated from the periods old enough
    to have reached it, and a period is scaled by the factors of all its remaining delays. After one
    pass over the lines, all work runs on an aggregate by class, period and delay.
    """
    arrival_month = timestamp_to_month_index("received_at").alias("arrival_month")
    triangle = materialize(
        filter_calendar_months(classified_lines)
        .groupBy("product_class", "running_month", arrival_month)
        .agg(total(col("revenue") * col("n_listings")).alias("revenue"))
    )
    as_of_month = lit(triangle.agg(F.max("arrival_month")).first()[0]).cast("int")
    end_months = {"delay": col("arrival_month"), "age": as_of_month}
    triangle = triangle.withColumns(
        {
            name: greatest(end - col("running_month"), lit(1))
            for name, end in end_months.items()
        }
    )

    step, delay = col("step"), col("delay")
    steps = triangle.select("product_class", delay.alias("step")).distinct()
    revenue_before = total(when(delay < step, col("revenue")))
    revenue_after = total(when(delay <= step, col("revenue")))
    factor = when(
        (revenue_before > 0) & (revenue_after > 0), ratio(revenue_after, revenue_before)
    ).otherwise(1.0)
    development_factors = (
        triangle.join(steps, "product_class")
        .where(col("age") >= step)
        .groupBy("product_class", "step")
        .agg(factor.alias("factor"))
    )
    remaining_factor = when(step > col("age"), col("factor")).otherwise(1.0)
    return (
        triangle.groupBy(
            "product_class", period_label("running_month").alias("period"), "age"
        )
        .agg(total("revenue").alias("revenue_received"))
        .join(development_factors, "product_class")
        .groupBy("product_class", "period", "age", "revenue_received")
        .agg(product(remaining_factor).alias("completion_factor"))
        .withColumn(
            "revenue_expected", col("revenue_received") * col("completion_factor")
        )
    )
