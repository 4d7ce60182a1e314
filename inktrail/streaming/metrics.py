"""Streaming metrics from the change feed, independent of batch boundaries and arrival order."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inktrail.functions.measures import COUNTS
from inktrail.functions.timestamps import hour_start, hours_between
from inktrail.operators.documents import accepted_envelopes, validate_documents
from inktrail.reports.running_totals import (
    extract_facts,
    read_kpis,
    stage_load,
    initialize_totals,
)
from inktrail.schemas import Table, month_partition_expr
from inktrail.session import materialize
from inktrail.sources.store import Store, Transaction
from inktrail.streaming.base import start_job

# A delivery is late if it arrives more than this many hours after the change.
LATE_HOURS = 2

LIVE_KPIS = Table(
    "live_kpis",
    {
        **dict.fromkeys(COUNTS, "bigint"),
        "completion_rate_pct": "double",
        "avg_hours_to_sign": "double",
    },
)

HOURLY_CHANGES = Table(
    "hourly_changes",
    {
        "hour_start": "timestamp_ntz",
        "status": "string",
        "changes": "bigint",
        "envelope_count": "bigint",
    },
    key=("hour_start", "status"),
    part=month_partition_expr("hour_start"),
)

SYNC_HEALTH = Table(
    "sync_health",
    {
        "window_start": "timestamp_ntz",
        "found": "bigint",
        "envelope_errors": "bigint",
        "recipient_errors": "bigint",
        "error_pct": "double",
        "late": "bigint",
        "max_lag_hours": "double",
    },
)


def start_live_totals(
    feed: DataFrame, store: Store, envelopes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `LIVE_KPIS` and the stored monthly report, initialized from `envelopes`."""

    def stage_batch(txn: Transaction, facts: DataFrame) -> None:
        stage_load(txn, facts)
        txn.replace(LIVE_KPIS, read_kpis(txn))

    initialize_totals(store, envelopes)
    return start_job(
        extract_facts(accepted_envelopes(feed)), store, "totals", stage_batch, interval
    )


def _drop_adjacent_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, which needs neither state nor a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def start_hourly_changes(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `HOURLY_CHANGES`: distinct changes and envelopes per event-time hour and status.

    Streaming does not support distinct counts, so each snapshot is exploded into two rows, one
    with its timestamp and one without, which are deduplicated and counted separately. Streaming
    deduplication runs only after the shuffle, so a map-side pass first reduces the skew from
    repeatedly delivered envelopes.
    """
    snapshots = accepted_envelopes(feed.where(F.isnotnull("changed_at")))
    counts = (
        _drop_adjacent_duplicates(
            snapshots.select("envelope_id", "status", "changed_at")
        )
        .select(
            "envelope_id",
            "status",
            hour_start(F.col("changed_at")).alias("hour_start"),
            F.explode(F.array("changed_at", F.lit(None))).alias("instant"),
        )
        .dropDuplicates()
        .groupBy("hour_start", "status")
        .agg(
            F.count("instant").alias("changes"),
            F.count_if(F.isnull("instant")).alias("envelope_count"),
        )
    )

    def stage_batch(txn: Transaction, updated_counts: DataFrame) -> None:
        txn.merge(HOURLY_CHANGES, materialize(updated_counts))

    return start_job(
        counts, store, HOURLY_CHANGES.name, stage_batch, interval, output_mode="update"
    )


def _aggregate_health_windows(validated: DataFrame) -> DataFrame:
    """Compute one batch's partial aggregates for 24-hour windows sliding by 6 hours."""
    lag_hours = hours_between(F.col("changed_at"), F.col("fetched_at"))
    stats = validated.groupBy("fetched_at").agg(
        F.count("*").alias("found"),
        F.count_if(F.col("stage") == "envelope").alias("envelope_errors"),
        F.count_if(F.col("stage") == "recipients").alias("recipient_errors"),
        F.count_if(lag_hours > LATE_HOURS).alias("late"),
        F.max(lag_hours).alias("max_lag_hours"),
    )
    return stats.withColumn(
        "window_start", F.window("fetched_at", "24 hours", "6 hours")["start"]
    )


def _health_aggs() -> list[Column]:
    count_columns = ("found", "envelope_errors", "recipient_errors", "late")
    total_errors = F.sum("envelope_errors") + F.sum("recipient_errors")
    return [
        *(F.sum(name).alias(name) for name in count_columns),
        (100 * total_errors / F.sum("found")).alias("error_pct"),
        F.max("max_lag_hours").alias("max_lag_hours"),
    ]


def start_sync_health(
    feed: DataFrame,
    store: Store,
    recipient_docs: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `SYNC_HEALTH`: error rate and delivery lag over sliding windows of fetch time.

    The aggregates merge across batches, so the result table is the only state: four rows a day.
    """

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated = validate_documents(
            batch_df, recipient_docs(), "changed_at", "fetched_at"
        )
        windows = _aggregate_health_windows(validated)
        partial_aggs = txn.read(SYNC_HEALTH).unionByName(
            windows, allowMissingColumns=True
        )
        txn.replace(
            SYNC_HEALTH, partial_aggs.groupBy("window_start").agg(*_health_aggs())
        )

    return start_job(feed, store, SYNC_HEALTH.name, stage_batch, interval)
