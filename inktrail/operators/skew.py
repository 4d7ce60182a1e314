"""Detection of skewed groups that are too large for one task.

Sizes are estimated from a sample, as in Spark's range partitioning. The estimate affects only
how rows are distributed across tasks: every row is processed, and no result depends on it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inktrail.session import materialize

# Groups with more rows than this are split before a window or a join.
GROUP_ROWS_SETTING = "spark.inktrail.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

_SAMPLES_PER_SPLIT = 32


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def max_splits(spark: SparkSession) -> int:
    """Return the split limit for a table: enough to hash evenly across shuffle partitions."""
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sample_rows(df: DataFrame, rows_per_split: int) -> tuple[DataFrame, int]:
    """Return a sample of `df` and the number of sampled rows that represent one split."""
    samples_per_split = min(_SAMPLES_PER_SPLIT, rows_per_split)
    return (
        df.sample(fraction=samples_per_split / rows_per_split, seed=0),
        samples_per_split,
    )


def _materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize a sampled result so all consumers and task retries see the same rows.

    Returns None if it is empty.
    """
    materialized = materialize(df)
    return None if materialized.isEmpty() else materialized


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_split: int
) -> DataFrame | None:
    """Return the keys with over `rows_per_split` rows and their split count `_pieces`, or None.

    At most `max_splits` keys are returned, so the result can be broadcast. Any key ranked beyond
    that limit has fewer rows than an average shuffle partition.
    """
    limit = max_splits(df.sparkSession)
    sample, samples_per_split = _sample_rows(df.select(*keys), rows_per_split)
    num_splits = F.least(
        F.ceil(F.col("count") / samples_per_split), F.lit(limit)
    ).alias("_pieces")
    hot_keys = sample.groupBy(*keys).count().where(F.col("count") > samples_per_split)
    return _materialize_if_nonempty(
        hot_keys.orderBy(F.desc("count")).limit(limit).select(*keys, num_splits)
    )


def find_slice_boundaries(
    df: DataFrame, row_count: int, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Return the `keys` and `order` values that split large groups into even slices, or None.

    The slice size grows with the table, so there are at most about `max_splits` boundaries.
    """
    spark = df.sparkSession
    rows_per_slice = max(max_group_rows(spark), row_count // max_splits(spark))
    if row_count <= rows_per_slice:
        return None
    sample, samples_per_slice = _sample_rows(df.select(*keys, *order), rows_per_slice)
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    flagged = sample.withColumn("_ends_slice", row_num % samples_per_slice == 0)
    return _materialize_if_nonempty(flagged.where("_ends_slice").drop("_ends_slice"))
