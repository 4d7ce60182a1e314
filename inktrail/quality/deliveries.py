"""Checks for envelopes affected by failed, out-of-order, late or duplicate deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.status import TERMINAL_STATUSES, has_status
from inktrail.functions.timestamps import seconds_between, time_literal
from inktrail.operators.joins import join_salted
from inktrail.session import materialize


def find_unrecovered_envelopes(
    validated_docs: DataFrame, envelopes: DataFrame
) -> DataFrame:
    """Return envelopes whose last delivery failed.

    These must be refetched because the checkpoint has advanced past them. `validated_docs` is
    the output of `validate_documents` and must include `fetched_at`.
    """
    seq = F.col("seq")
    last_good_seq = F.col("last_good_seq")
    deliveries = materialize(
        validated_docs.where(F.isnotnull("envelope_id")).select(
            "envelope_id", seq, "stage", "fetched_at"
        )
    )
    last_valid = (
        deliveries.where(F.isnull("stage"))
        .groupBy("envelope_id")
        .agg(F.max(seq).alias("last_good_seq"))
    )
    stored_ids = envelopes.select(
        "envelope_id", F.lit(True).alias("is_stored")
    ).distinct()
    return (
        join_salted(
            deliveries.where(F.isnotnull("stage")),
            last_valid,
            ["envelope_id"],
            "seq",
            "left",
        )
        .where(F.isnull(last_good_seq) | (seq > last_good_seq))
        .groupBy("envelope_id")
        .agg(
            F.max(seq).alias("last_seq"),
            F.max_by("stage", seq).alias("stage"),
            F.max(last_good_seq).alias("last_good_seq"),
            F.count("*").alias("failures"),
            F.min("fetched_at").alias("failing_since"),
        )
        .join(stored_ids, "envelope_id", "left")
        .fillna({"is_stored": False})
    )


def find_stale_overwrites(snapshots: DataFrame) -> DataFrame:
    """Return envelopes whose last accepted snapshot is older than a previously delivered one.

    Each row identifies the snapshot to restore. `reopened` flags the most severe case, where an
    envelope reverted from a terminal to a non-terminal status.
    """
    snapshot = F.struct("changed_at", "seq", "status")
    applied_at = F.col("applied.changed_at")
    newest_at = F.col("newest.changed_at")
    was_terminal = has_status(*TERMINAL_STATUSES, column="newest.status")
    return (
        snapshots.groupBy("envelope_id")
        .agg(
            F.max_by(snapshot, "seq").alias("applied"), F.max(snapshot).alias("newest")
        )
        .where(applied_at < newest_at)
        .select(
            "envelope_id",
            F.col("applied.seq").alias("applied_seq"),
            F.col("applied.status").alias("applied_status"),
            F.col("newest.seq").alias("newest_seq"),
            F.col("newest.status").alias("newest_status"),
            seconds_between(applied_at, newest_at).alias("seconds_behind"),
            (
                was_terminal & ~has_status(*TERMINAL_STATUSES, column="applied.status")
            ).alias("reopened"),
        )
    )


def find_missed_changes(snapshots: DataFrame, checkpoint: datetime) -> DataFrame:
    """Return envelopes with late-arriving snapshots, dated before the checkpoint but fetched after.

    Scheduled runs never request these snapshots. Each row shows the envelope's latest missed
    snapshot. Unless a later change has superseded it, it remains missing from the store until
    the checkpoint is rewound to its `changed_at`.
    """
    cutoff = time_literal(checkpoint.replace(microsecond=0))
    changed_at = F.col("changed_at")
    is_missed = (changed_at < cutoff) & (F.col("fetched_at") > cutoff)
    return (
        snapshots.where(is_missed | (changed_at >= cutoff))
        .groupBy("envelope_id")
        .agg(
            F.count_if(is_missed).alias("missed"),
            F.max(F.when(is_missed, F.struct(changed_at, "seq", "status"))).alias(
                "newest"
            ),
            F.bool_or(changed_at >= cutoff).alias("is_superseded"),
        )
        .where(F.col("missed") > 0)
        .select("envelope_id", "missed", "newest.*", "is_superseded")
    )


def find_duplicate_deliveries(snapshots: DataFrame) -> DataFrame:
    """Return envelopes with duplicate payloads, e.g. from a loop in the upstream service.

    Payloads are compared by SHA-256 digest to avoid shuffling full documents.
    """
    return (
        snapshots.groupBy("envelope_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct(F.sha2("payload", 256)).alias("versions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn("repeats", F.col("deliveries") - F.col("versions"))
        .where(F.col("repeats") > 0)
    )
