"""Exact medians and percentiles for groups too large for a single task.

Spark's exact ``percentile`` buffers all distinct values of a group in one task's memory.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small
from fareline.sources.scratch import materialize

Rank = Callable[[Column], Column]

# For values in microseconds, a bucket (cell) of width 2**20 spans about one second.
_CELL_BITS = 20


def percentile_rank(percent: int) -> Rank:
    """Return a function mapping group size to a percentile's rank (nearest-rank method)."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def upper_middle_rank(size: Column) -> Column:
    """Return the rank of the median, or of the upper median if ``size`` is even."""
    return F.shiftright(size, 1) + 1


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's ``size`` and its values at the requested ranks.

    Args:
        counts: Frequency table with non-null grouping ``keys``, an integer ``value`` and its
            ``count``. It is scanned twice, so it should be cheap to read.
        ranks: Maps each output column to a function from group size to 1-based rank.

    The first pass buckets values into fixed-width cells and finds the cell containing each rank.
    The second sorts only the values in those cells. A task therefore sorts either a group's
    cells or one cell's distinct values, neither of which grows with the row count.
    """
    bucketed = counts.withColumn("cell", F.shiftright("value", _CELL_BITS))
    count = F.col("count")
    count_below = F.col("below")
    rank = F.col("rank")
    contains_rank = (count_below < rank) & (rank <= count_below + count)

    group_window = Window.partitionBy(*keys)
    cell_counts = bucketed.groupBy(*keys, "cell").agg(F.sum(count).alias("count"))
    cell_offsets = cell_counts.withColumns(
        {
            "below": F.sum(count).over(group_window.orderBy("cell")) - count,
            "size": F.sum(count).over(group_window),
        }
    )
    rank_structs = [
        F.struct(F.lit(name).alias("name"), rank_fn(F.col("size")).alias("rank"))
        for name, rank_fn in ranks.items()
    ]
    target_cells = materialize(
        cell_offsets.select("*", F.inline(F.array(*rank_structs)))
        .filter(contains_rank)
        .select(*keys, "size", "cell", "name", (rank - count_below).alias("rank"))
    )

    cell_window = Window.partitionBy(*keys, "name").orderBy("value")
    rank_values = (
        bucketed.join(broadcast_if_small(target_cells), [*keys, "cell"])
        .groupBy(*keys, "size", "name", "rank", "value")
        .agg(F.sum(count).alias("count"))
        .withColumn("below", F.sum(count).over(cell_window) - count)
        .filter(contains_rank)
    )
    return rank_values.groupBy(*keys, "size").agg(
        *(
            F.max(F.when(F.col("name") == name, F.col("value"))).alias(name)
            for name in ranks
        )
    )
