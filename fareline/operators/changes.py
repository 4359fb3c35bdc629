"""Change detection between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_row_changes(before: DataFrame, after: DataFrame, by: str) -> DataFrame:
    """Count ``rows_removed`` and ``rows_added`` for each value of ``by``.

    Rows have no key and are compared as multisets over the columns common to both snapshots: three
    identical rows before and one after count as two removed. Both snapshots go through a single
    aggregation, which combines duplicates map-side before the shuffle.
    """
    common_columns = [f"`{name}`" for name in before.columns if name in after.columns]
    deltas = before.select(*common_columns, F.lit(-1).alias("growth")).union(
        after.select(*common_columns, F.lit(1))
    )
    net_changes = deltas.groupBy(common_columns).agg(F.sum("growth").alias("growth"))
    return net_changes.groupBy(by).agg(
        F.sum(F.greatest(-F.col("growth"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest("growth", F.lit(0))).alias("rows_added"),
    )


def diff_revenue_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes from ``old`` to ``new``, keyed by day and zone."""

    def prefix_metrics(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.withColumnsRenamed(
            {
                "nb_trips": f"{prefix}_trips",
                "total_revenue_usd": f"{prefix}_revenue_usd",
            }
        )

    has_changed = (F.col("old_trips") != F.col("new_trips")) | (
        F.col("old_revenue_usd") != F.col("new_revenue_usd")
    )
    action = (
        F.when(F.isnull("old_trips"), "insert")
        .when(F.isnull("new_trips"), "delete")
        .when(has_changed, "update")
    )
    joined = prefix_metrics(old, "old").join(
        prefix_metrics(new, "new"), ["day", "zone_id"], "full"
    )
    return joined.select(
        "day",
        "zone_id",
        action.alias("action"),
        "old_trips",
        "new_trips",
        "old_revenue_usd",
        "new_revenue_usd",
    ).filter(F.isnotnull("action"))
