"""Exact percentiles and ranks that do not require a group to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.operators.ordered import group_sum, ordered_groups, running_sum


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Return each group's non-null count, `measured`, and one column per named quantile.

    Distinct values are counted first. The cumulative count gives each value's range of sorted
    positions, and each quantile is linearly interpolated between the two adjacent values.
    """
    frequency = F.col("copies")
    cum_count = F.col("through")
    total_count = F.col("measured")
    counts = (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    cumulative = ordered_groups(counts, keys, [value_col]).scan(
        through=running_sum(frequency), measured=group_sum(frequency)
    )

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                index.between(cum_count - frequency, cum_count - 1), F.col(value_col)
            )
        )

    def percentile(quantile: float) -> Column:
        position = (total_count - 1) * float(quantile)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return F.least(low + (high - low) * (position - F.floor(position)), high)

    return cumulative.rows.groupBy(*keys, "measured").agg(
        *(percentile(quantile).alias(name) for name, quantile in quantiles.items())
    )


def rank_by_count(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Add each row's `rank` by descending `count_col` and its `share_pct` of the key's total.

    Tied rows get the same rank. The window runs over the distinct counts of each non-null key
    rather than over its rows: counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    ties = F.col("ties")
    window = Window.partitionBy(key)
    histogram = counts.groupBy(key, count_col).agg(F.count("*").alias("ties"))
    ranks = histogram.select(
        key,
        count_col,
        (F.sum(ties).over(window.orderBy(F.desc(count_col))) - ties + 1)
        .cast("int")
        .alias("rank"),
        (100 * F.col(count_col) / F.sum(ties * F.col(count_col)).over(window)).alias(
            "share_pct"
        ),
    )
    return counts.join(ranks, [key, count_col])
