"""A sort-merge join of keys with their prefixes, for two tables of any size.

In sorted order, the keys that start with a prefix form an interval, and any two such intervals are
nested or disjoint. A single pass with a stack of open intervals therefore finds all matches. The
keys are range-partitioned, and each prefix is replicated to every range its interval overlaps.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from inktrail.llm.staging import shuffle_partitions, stage

_SAMPLES_PER_RANGE = 20
# Range boundaries are truncated to this length to limit their size. Any string is a valid boundary.
_BOUNDARY_CHARS = 256


def _sample_range_boundaries(df: DataFrame, n_ranges: int) -> list[tuple[str, int]]:
    """Sample boundaries for about `n_ranges` equal ranges. Salting lets a hot key span ranges."""
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(df.count(), 1))
    sample = df.select(F.left("key", F.lit(_BOUNDARY_CHARS)), "salt").sample(
        fraction, seed=0
    )
    sorted_keys = sorted(map(tuple, sample.collect()))
    return (
        [sorted_keys[len(sorted_keys) * i // n_ranges] for i in range(1, n_ranges)]
        if sorted_keys
        else []
    )


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_range = None
    prefix_stack = []
    value_stack = []
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist() for name in ("range", "key", "is_point", "value")
        )
        for range_id, key, is_point, value in zip(*columns):
            while prefix_stack and (
                range_id != current_range or not key.startswith(prefix_stack[-1])
            ):
                del prefix_stack[-1], value_stack[-1]
            current_range = range_id
            if is_point:
                matches.append(value_stack.copy())
            else:
                prefix_stack.append(key)
                value_stack.append(value)
        matches_array = pa.array(matches, pa.list_(batch["value"].type))
        yield pa.record_batch(
            {"item": batch["item"].filter(batch["is_point"]), "matches": matches_array}
        )


def join_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join `(key, item)` points to `(key, value)` prefixes, returning `item` and `matches`.

    `matches` lists the values of the prefixes that the point's key starts with, shortest prefix
    first. Keys must not be null, and prefix keys must be unique.
    """
    spark = points.sparkSession
    salted = points.select("key", "item", F.xxhash64("item").alias("salt"))
    combined = salted.unionByName(
        prefixes.select("key", "value"), allowMissingColumns=True
    )
    combined = combined.withColumns(
        {"is_point": F.isnotnull("salt"), "salt": F.coalesce("salt", F.lit(0))}
    )
    combined = stage(combined, "keys")
    n_ranges = shuffle_partitions(spark)
    broadcast_boundaries = spark.sparkContext.broadcast(
        _sample_range_boundaries(combined, n_ranges)
    )

    def find_range_ids(key: str, salt: int, is_point: bool) -> list[int]:
        boundaries = broadcast_boundaries.value
        if is_point:
            return [bisect_left(boundaries, (key, salt))]
        last_range = bisect_right(
            boundaries, key, key=lambda boundary: boundary[0][: len(key)]
        )
        return list(range(bisect_left(boundaries, (key,)), last_range + 1))

    @F.arrow_udf("array<int>")
    def range_ids_udf(keys: pa.Array, salts: pa.Array, is_point: pa.Array) -> pa.Array:
        range_ids = map(
            find_range_ids, keys.to_pylist(), salts.to_pylist(), is_point.to_pylist()
        )
        return pa.array(list(range_ids), pa.list_(pa.int32()))

    exploded = combined.withColumn(
        "range", F.explode_outer(range_ids_udf("key", "salt", "is_point"))
    )
    partitioned = exploded.repartitionById(n_ranges, "range").sortWithinPartitions(
        "range", "key", "is_point"
    )
    matches_field = StructField("matches", ArrayType(combined.schema["value"].dataType))
    return partitioned.mapInArrow(
        _match_sorted_prefixes, StructType([combined.schema["item"], matches_field])
    )
