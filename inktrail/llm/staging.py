"""Staging tables in shared storage, and prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inktrail.llm.columns import named
from inktrail.operators.joins import join_null_safe
from inktrail.sources.tables import write_table

# Broadcast threshold for id lists. Each id takes about 30 bytes in the hash table.
MAX_BROADCAST_IDS = 4_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` to a staging table that survives executor loss.

    Shuffle files are not needed once the table is written, so Spark is configured to delete
    them immediately instead of waiting for garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_table(df, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def id_list(ids: DataFrame) -> DataFrame:
    """Stage an id column for filtering texts. Small lists are broadcast to avoid a shuffle."""
    staged_ids = stage(ids, "ids")
    return (
        F.broadcast(staged_ids)
        if staged_ids.count() <= MAX_BROADCAST_IDS
        else staged_ids
    )


def with_exclusive_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each of `values` with its sum over preceding rows with the same `keys`.

    Range partitioning splits large groups into slices. One window sums within each slice, and
    another runs over the per-slice totals to get the offset from preceding slices. `df` is
    read twice.
    """
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    staged = stage(partitioned.withColumn("_slice", F.spark_partition_id()), "slices")
    slice_key = ["_slice", *keys]

    def sum_preceding(
        value: Column, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    sums = staged.groupBy(*slice_key).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    offset_cols = {
        name: sum_preceding(F.col(name), keys, ["_slice"]) for name in values
    }
    offsets = sums.select(*slice_key, F.struct(*named(**offset_cols)).alias("_carry"))
    totals = {
        name: F.col("_carry")[name] + sum_preceding(value, slice_key, order_by)
        for name, value in values.items()
    }
    return (
        join_null_safe(staged, offsets, slice_key)
        .withColumns(totals)
        .drop("_slice", "_carry")
    )
