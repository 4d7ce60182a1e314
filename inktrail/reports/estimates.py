"""Approximate aggregations using fixed-size, mergeable sketches to avoid a full shuffle.

Each scan task builds its own sketches. They are merged in two stages so that no single task has
to merge the output of a hundred thousand scan tasks.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from inktrail.functions.timestamps import month_label
from inktrail.reports.recipients import with_address
from inktrail.reports.trends import with_periods

# 2^15 HyperLogLog registers give a standard error of 0.6% using at most 32 kB.
HLL_LG_CONFIG_K = 15
# A KLL sketch of this size has a rank error below 0.0005 with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# Counters in the frequent-items sketch. Count error is below 3.5 / 16,384 of the total row count.
MAX_TRACKED_ITEMS = 12_000

_NUM_SHARDS = 256


def _group_by_shard(df: DataFrame, *group_cols: Column | str) -> GroupedData:
    shard = F.pmod(F.spark_partition_id(), F.lit(_NUM_SHARDS))
    return df.withColumn("_shard", shard).groupBy(*group_cols, "_shard")


def monthly_reach(recipients: DataFrame) -> DataFrame:
    """Return the request count and a HyperLogLog sketch of recipient addresses by month sent."""
    sent = with_address(recipients).where(F.isnotnull("sent_at"))
    shard_sketches = _group_by_shard(
        sent, month_label(F.col("sent_at")).alias("year_month")
    ).agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg("address", HLL_LG_CONFIG_K).alias("sketch"),
    )
    return shard_sketches.groupBy("year_month").agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_addresses(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per month, year and overall using only `monthly_reach` output."""
    return (
        with_periods(monthly_sketches, "month", "year", "all")
        .groupBy("level", "period")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"),
        )
    )


def estimate_signing_quantiles(recipients: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of recipients' hours to sign, per role and overall."""
    shard_sketches = _group_by_shard(
        recipients.where(F.isnotnull("hours_to_sign")), "role_name"
    ).agg(
        F.count("*").alias("measured"),
        F.kll_sketch_agg_double("hours_to_sign", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = shard_sketches.rollup("role_name").agg(
        F.when(F.grouping("role_name") == 1, "all").otherwise("role").alias("level"),
        F.sum("measured").alias("measured"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (50, 90, 99)
    )
    return merged.select("level", "role_name", "measured", *quantiles)


def estimate_frequent_addresses(
    recipients: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return addresses whose estimated share of all requests is at least `min_share`.

    At most 1 / `min_share` addresses can meet this threshold, so a top-k query of that size
    includes all of them.
    """
    shard_sketches = _group_by_shard(with_address(recipients)).agg(
        F.count("*").alias("requests"),
        F.expr(f"approx_top_k_accumulate(address, {MAX_TRACKED_ITEMS})").alias(
            "sketch"
        ),
    )
    # Group by a constant so empty input yields no sketch; Spark cannot serialize an empty one.
    merged = shard_sketches.groupBy(F.lit("all")).agg(
        F.sum("requests").alias("total_requests"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})").alias("sketch"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {int(1 / min_share) + 1})")
    candidates = merged.select(
        F.inline(top_k).alias("address", "requests"), "total_requests"
    )
    return candidates.where(F.col("requests") >= min_share * F.col("total_requests"))
