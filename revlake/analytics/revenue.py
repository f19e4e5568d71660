"""Monthly recurring revenue (MRR) analytics: history, movements, cohorts and concentration.

Months are the integer indexes returned by `month_of`, and all metrics are measured at month end.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    first,
    greatest,
    grouping,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
)

from revlake.functions.business import has_paid_service
from revlake.functions.dates import month_end, month_of
from revlake.functions.numbers import (
    split_amount,
    sum_counts,
    combine_amount_parts,
    coalesce_zero,
    amount_part_names,
    percent,
    apply_sign,
    total,
)
from revlake.layers.gold import MRR_DIMENSIONS
from revlake.operators.grouping import pad_groups
from revlake.operators.joins import salted_join
from revlake.operators.sequences import running_totals
from revlake.session import materialize


def build_mrr_intervals(
    subscriptions: DataFrame, keys: Sequence[str], months: range
) -> DataFrame:
    """Build intervals of constant MRR per key: MRR equals `level` from `month` (inclusive) to `until` (exclusive).

    The `change` columns hold the MRR delta in `month`, and `subscriptions` counts those in service. Each subscription
    emits one start event and at most one end event, so the work does not grow with the number of months. A key's
    window partition has at most one row per month, regardless of how many subscriptions it has.
    """
    periods = subscriptions.filter(has_paid_service()).select(
        *keys,
        *(part.alias(name) for name, part in split_amount("change", "mrr").items()),
        greatest(month_of("start_date"), lit(months.start)).alias("first"),
        least(month_of("end_date"), lit(months.stop)).alias("stop"),
    )
    month_by_sign = create_map(lit(1), "first", lit(-1), "stop")
    change_columns = amount_part_names("change")
    deltas = (
        periods.filter(col("first") < col("stop"))
        .select(*keys, *change_columns, explode(month_by_sign).alias("opened", "month"))
        .filter(col("month") < months.stop)
        .groupBy(*keys, "month")
        .agg(
            *(
                F.sum(apply_sign(part, col("opened"))).alias(part)
                for part in change_columns
            ),
            F.sum("opened").alias("opened"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("month")
    return deltas.withColumns(_running_total_columns("level", key_window)).select(
        *keys,
        "month",
        lead("month", default=months.stop).over(key_window).alias("until"),
        *change_columns,
        combine_amount_parts("level").alias("level"),
        F.sum("opened").over(key_window).alias("subscriptions"),
    )


def _running_total_columns(name: str, window: WindowSpec) -> dict[str, Column]:
    """Sum each amount part of `change` over `window`, keyed by the matching part name of `name`."""
    return {
        target: F.sum(part).over(window)
        for target, part in zip(amount_part_names(name), amount_part_names("change"))
    }


def monthly_mrr(subscriptions: DataFrame, months: range) -> DataFrame:
    """Compute MRR and counts of in-service subscriptions and their customers by month end and plan."""
    intervals = build_mrr_intervals(
        subscriptions, ["customer_id", "plan"], months
    ).filter(col("subscriptions") > 0)
    interval_totals = intervals.groupBy("plan", "month", "until").agg(
        total("level").alias("mrr"),
        F.sum("subscriptions").alias("subscriptions"),
        count("*").alias("customers"),
    )
    return (
        interval_totals.withColumn(
            "month", explode(sequence("month", col("until") - 1))
        )
        .groupBy(month_end("month").alias("month_end"), "plan")
        .agg(
            total("mrr").alias("mrr"),
            F.sum("subscriptions").alias("subscriptions"),
            F.sum("customers").alias("customers"),
        )
    )


def mrr_movements(subscriptions: DataFrame, months: range) -> DataFrame:
    """Build the monthly bridge from opening to closing MRR, classifying movements at the customer level."""
    extended_months = range(months.start - 1, months.stop)
    level = col("level")
    change = col("change").cast("double") + col("change_rest")
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    movement_type = (
        when(coalesce_zero(F.max(level).over(history_window)) == 0, "new")
        .when(last(level).over(history_window) == 0, "reactivated")
        .when(level == 0, "churned")
        .when(change > 0, "expansion")
        .otherwise("contraction")
    )
    movements = build_mrr_intervals(subscriptions, ["customer_id"], extended_months)
    movements = movements.select(
        "month",
        *amount_part_names("change"),
        when(change != 0, movement_type).alias("kind"),
    )
    movements = pad_groups(movements, "month", extended_months)

    movement_types = ("new", "reactivated", "expansion", "contraction", "churned")
    monthly_totals = movements.groupBy("month").agg(
        *(
            total(F.abs(change), where=col("kind") == kind).alias(f"{kind}_mrr")
            for kind in movement_types
        ),
        *(F.sum(part).alias(part) for part in amount_part_names("change")),
        count_if(col("kind").isin("new", "reactivated")).alias("won_customers"),
        count_if(col("kind") == "churned").alias("lost_customers"),
    )
    closing_window = Window.orderBy("month")
    opening_window = closing_window.rowsBetween(Window.unboundedPreceding, -1)
    bridge = monthly_totals.withColumns(
        _running_total_columns("opening", opening_window)
        | _running_total_columns("closing", closing_window)
    ).select(
        "month",
        month_end("month").alias("month_end"),
        coalesce_zero(combine_amount_parts("opening")).alias("opening_mrr"),
        *(f"{kind}_mrr" for kind in movement_types),
        coalesce_zero(combine_amount_parts("closing")).alias("closing_mrr"),
        F.sum(col("won_customers") - col("lost_customers"))
        .over(opening_window)
        .alias("opening_customers"),
        "lost_customers",
    )
    return bridge.filter(col("month") >= months.start).drop("month")


def cohort_retention(subscriptions: DataFrame, months: range) -> DataFrame:
    """Compute monthly customer and revenue retention, with cohorts defined by the first month end with positive MRR."""
    paid_intervals = build_mrr_intervals(subscriptions, ["customer_id"], months).filter(
        col("level") > 0
    )
    interval_totals = (
        paid_intervals.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month", "until")
        .agg(count("*").alias("customers"), total("level").alias("level"))
    )
    in_interval = (col("cohort") + col("months_since")).between(
        col("month"), col("until") - 1
    )
    cohort_totals = (
        interval_totals.withColumn(
            "months_since", explode(sequence(lit(0), months[-1] - col("cohort")))
        )
        .groupBy("cohort", "months_since")
        .agg(
            sum_counts("customers", where=in_interval).alias("retained_customers"),
            total("level", where=in_interval).alias("mrr"),
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    cohort_customers = first("retained_customers").over(cohort_window)
    return cohort_totals.select(
        month_end("cohort").alias("cohort_month_end"),
        "months_since",
        cohort_customers.alias("cohort_customers"),
        "retained_customers",
        "mrr",
        percent("retained_customers", cohort_customers).alias("retention_pct"),
        percent("mrr", first("mrr").over(cohort_window)).alias("revenue_retention_pct"),
    )


def revenue_retention(
    subscriptions: DataFrame, months: range, lag: int = 12
) -> DataFrame:
    """Compute net and gross revenue retention at each month end for customers who were paying `lag` months earlier.

    Net retention uses current MRR, including expansion. Gross retention caps each customer at their prior MRR.
    """
    intervals = build_mrr_intervals(
        subscriptions, ["customer_id"], range(months.start - lag, months.stop)
    )
    month_offset = col("delay")
    current_mrr = col("level")
    prior_mrr = col("former")
    customer_window = Window.partitionBy("customer_id").orderBy("month", "delay")
    aligned_intervals = (
        intervals.select(
            "customer_id", "month", "level", explode(lit([0, lag])).alias("delay")
        )
        .withColumn("month", col("month") + month_offset)
        .select(
            greatest("month", lit(months.start)).alias("first"),
            least(lead("month").over(customer_window), lit(months.stop)).alias("until"),
            coalesce_zero(
                last(when(month_offset == 0, current_mrr), ignorenulls=True).over(
                    customer_window
                )
            ).alias("level"),
            last(when(month_offset == lag, current_mrr), ignorenulls=True)
            .over(customer_window)
            .alias("former"),
        )
    )
    interval_totals = (
        aligned_intervals.filter((prior_mrr > 0) & (col("first") < col("until")))
        .groupBy("first", "until")
        .agg(
            count("*").alias("customers"),
            total(prior_mrr).alias("former"),
            total(current_mrr).alias("level"),
            total(least(current_mrr, prior_mrr)).alias("kept"),
        )
    )
    return (
        interval_totals.withColumn(
            "month", explode(sequence("first", col("until") - 1))
        )
        .groupBy(month_end("month").alias("month_end"))
        .agg(
            F.sum("customers").alias("former_customers"),
            total(prior_mrr).alias("former_mrr"),
            total(current_mrr).alias("current_mrr"),
            percent(total(current_mrr), total(prior_mrr)).alias("net_retention_pct"),
            percent(total("kept"), total(prior_mrr)).alias("gross_retention_pct"),
        )
    )


def compute_active_mrr(subscriptions: DataFrame, *keys: str) -> DataFrame:
    """Sum the MRR of active subscriptions as `active_mrr`, grouped by customer and any additional `keys`."""
    return (
        subscriptions.filter("is_active")
        .groupBy("customer_id", *keys)
        .agg(total("mrr").alias("active_mrr"))
    )


def revenue_concentration(subscriptions: DataFrame) -> DataFrame:
    """Rank paying customers by active MRR, with the cumulative share of all customers paying at least as much.

    Ranks are computed per distinct amount and joined back, because MRR is heavily skewed toward list prices.
    """
    paying_customers = materialize(
        compute_active_mrr(subscriptions).filter(col("active_mrr") > 0)
    )
    sum_exprs = (
        F.sum(part).alias(name)
        for name, part in split_amount("mrr", "active_mrr").items()
    )
    totals_by_amount = paying_customers.groupBy("active_mrr").agg(
        count("*").alias("customers"), *sum_exprs
    )
    cumulative_mrr, total_mrr = (
        col(f"mrr_{suffix}") + col(f"mrr_rest_{suffix}")
        for suffix in ("so_far", "overall")
    )
    ranks = running_totals(
        totals_by_amount, [desc("active_mrr")], ["customers", "mrr", "mrr_rest"]
    ).select(
        "active_mrr",
        (col("customers_so_far") - col("customers") + 1).alias("position"),
        percent(cumulative_mrr, total_mrr).alias("cumulative_pct"),
    )
    return salted_join(paying_customers, ranks, ["active_mrr"], spread_by="customer_id")


def mrr_cube(wide_df: DataFrame) -> DataFrame:
    """Aggregate subscriptions, customers and MRR over every subset of plan, segment, billing cycle and country.

    Each customer has one segment and one country, so distinct customer counts are additive across those dimensions.
    Only the four grouping sets of plan and billing cycle need a distinct count, rather than all sixteen.
    """
    subscription_dims = ("plan", "billing_cycle")
    customer_dims = ("segment", "country")
    flag_columns = {column: f"by_{column}" for column in MRR_DIMENSIONS}

    def aggregate_cube(
        df: DataFrame,
        cube_columns: Sequence[str],
        fixed_columns: Sequence[str],
        *metrics,
    ) -> DataFrame:
        grouping_sets = [
            [*fixed_columns, *subset]
            for size in range(len(cube_columns) + 1)
            for subset in combinations(cube_columns, size)
        ]
        grouping_flags = [
            (grouping(column) == 0).alias(flag_columns[column])
            for column in cube_columns
        ]
        return df.groupingSets(grouping_sets, *fixed_columns, *cube_columns).agg(
            *grouping_flags, *metrics
        )

    partial_totals = aggregate_cube(
        wide_df,
        subscription_dims,
        customer_dims,
        count("*").alias("subscription_count"),
        count_distinct("customer_id").alias("customers"),
        total("mrr").alias("total_mrr"),
        total("mrr", where="is_active").alias("active_mrr"),
    )
    totals = aggregate_cube(
        partial_totals,
        customer_dims,
        [*subscription_dims, *(flag_columns[column] for column in subscription_dims)],
        F.sum("subscription_count").alias("subscription_count"),
        F.sum("customers").alias("customers"),
        total("total_mrr").alias("total_mrr"),
        total("active_mrr").alias("active_mrr"),
    )
    dimension_names = concat_ws(
        ",", *(when(col(flag), column) for column, flag in flag_columns.items())
    )
    grouped_by = (
        when(dimension_names == "", "all")
        .otherwise(dimension_names)
        .alias("grouped_by")
    )
    return totals.select(
        grouped_by,
        *MRR_DIMENSIONS,
        "subscription_count",
        "customers",
        "total_mrr",
        "active_mrr",
    )
