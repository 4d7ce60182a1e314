"""Joins for nullable or skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.operators.skew import find_hot_keys, max_group_rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    piece_rows: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join on `keys`, salting the hot keys of `left` into buckets of about `piece_rows` rows.

    Adaptive query execution splits a skewed join only when both sides come directly from a
    shuffle; use this when `right` is an aggregate or the result of another join on the same keys.
    The salt is hashed from the `spread_by` column, which must vary within a key. `left` is read
    twice.

    Spark sizes join partitions by input size. If the output is much larger, set the partition
    count with `tasks`.
    """
    hot_keys = find_hot_keys(
        left, keys, piece_rows or max_group_rows(left.sparkSession)
    )
    if hot_keys is None:
        return left.join(right, list(keys), how)
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_null_safe(df, F.broadcast(hot_keys), keys, "left")
        salted = salted.withColumn("_salt", salt).drop("_pieces")
        return salted.repartition(tasks, *keys, "_salt") if tasks else salted

    salted_left = add_salt(left, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")
