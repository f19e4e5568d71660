"""Detect changes between two refreshes by comparing their stored silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, struct, when

from revlake.domain import CUSTOMERS, SUBSCRIPTIONS, Source
from revlake.layers.tables import Layers
from revlake.operators.grouping import union_all

DIFFERENCES_TABLE = "refresh_differences"

# Age columns are excluded from the comparison because they change every day.
_COMPARED_COLUMNS = {
    CUSTOMERS: CUSTOMERS.columns[1:],
    SUBSCRIPTIONS: (*SUBSCRIPTIONS.columns[1:], "is_active"),
}


def diff_snapshots(before: Layers, after: Layers) -> DataFrame:
    """Return one row for each customer and subscription that was inserted, updated or deleted.

    `changed_columns` lists the columns that differ in an updated record, and `active_mrr_change` is the change in a
    subscription's active MRR. The join is null-safe, so a subscription with a null id matches across snapshots.
    """
    return union_all(
        _diff_source(before, after, source) for source in _COMPARED_COLUMNS
    )


def _diff_source(before: Layers, after: Layers, source: Source) -> DataFrame:
    columns = sorted(_COMPARED_COLUMNS[source])
    old, new = (
        layers[source.silver_table].select(
            col(source.key).alias(f"{side}_id"), struct(*columns).alias(side)
        )
        for side, layers in (("old", before), ("new", after))
    )
    changed_columns = (
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in columns
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    mrr_change = (
        _active_mrr("new") - _active_mrr("old")
        if source is SUBSCRIPTIONS
        else lit(None).cast("double")
    )
    joined = old.join(new, col("old_id").eqNullSafe(col("new_id")), "full")
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        lit(source.silver_table).alias("table_name"),
        coalesce("old_id", "new_id").alias("record_id"),
        change_type.alias("change"),
        when(change_type == "updated", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        mrr_change.alias("active_mrr_change"),
    )


def _active_mrr(side: str) -> Column:
    return when(col(f"{side}.is_active"), col(f"{side}.mrr")).otherwise(0.0)
