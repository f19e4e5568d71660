"""Forecast MRR by extrapolating each plan's latest value along its least-squares trend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    isnull,
    lit,
    regr_slope,
    when,
)

from revlake.analytics.revenue import monthly_mrr
from revlake.domain import PLANS
from revlake.functions.dates import month_end, month_of
from revlake.functions.numbers import coalesce_zero, percent
from revlake.operators.grouping import pad_groups


def backtest(
    subscriptions: DataFrame,
    months: range,
    trend_months: int = 12,
    plans: Sequence[str] = PLANS,
) -> DataFrame:
    """Forecast month-end MRR for `months` from the preceding `trend_months`, and return it alongside the actuals.

    Months before a plan's first revenue are excluded so that leading zeros do not bias a new plan's trend.
    """
    all_months = range(months.start - trend_months, months.stop)
    actuals = monthly_mrr(subscriptions.filter(col("plan").isin(*plans)), all_months)
    row_months = when(isnull("month_end"), lit(list(all_months))).otherwise(
        array(month_of("month_end"))
    )
    series = (
        pad_groups(actuals, "plan", plans)
        .withColumn("month", explode(row_months))
        .groupBy("plan", "month")
        .agg(coalesce_zero(F.sum("mrr")).alias("mrr"))
    )

    month = col("month")
    mrr = col("mrr")
    origin = months.start - 1
    plan_window = Window.partitionBy("plan")
    is_history = (month <= origin) & (F.max(mrr).over(plan_window.orderBy(month)) > 0)
    slope = coalesce_zero(regr_slope("history", month).over(plan_window))
    level = F.max(when(month == origin, mrr)).over(plan_window)
    return (
        series.withColumn("history", when(is_history, mrr))
        .withColumn("forecast_mrr", greatest(level + slope * (month - origin), lit(0)))
        .filter(month > origin)
        .select(
            "plan",
            month_end(month).alias("month_end"),
            mrr.alias("actual_mrr"),
            "forecast_mrr",
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error (MAE) and mean absolute percentage error (MAPE) for each plan."""
    abs_error = F.abs(col("forecast_mrr") - col("actual_mrr"))
    by_plan = forecasts.groupBy("plan")
    return by_plan.agg(
        avg(abs_error).alias("error"),
        avg(percent(abs_error, "actual_mrr")).alias("error_pct"),
    )
