"""Envelope history from the change feed: status intervals and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.ordered import (
    group_sum,
    next_row,
    ordered_groups,
    previous_row,
    row_number,
    running_max,
)
from inktrail.session import materialize


def build_status_intervals(snapshots: DataFrame) -> DataFrame:
    """Collapse an envelope's consecutive snapshots with equal status into SCD Type 2 intervals.

    Accepted snapshots are ordered by change time, which handles late arrivals. Only the first row
    of each interval is kept; its snapshot count is the row-number gap to the next such row.
    """
    timestamped = snapshots.where(F.isnotnull("changed_at"))
    timeline = ordered_groups(
        timestamped.select("envelope_id", "changed_at", "seq", "status"),
        ["envelope_id"],
        ["changed_at", "seq"],
    )
    intervals = (
        timeline.scan(
            before=previous_row("status"), place=row_number(), last=group_sum(F.lit(1))
        )
        .where(F.isnull("before") | ~F.equal_null("before.status", "status"))
        .scan(version=row_number(), after=next_row("changed_at", "place"))
    )
    return intervals.rows.select(
        "envelope_id",
        F.col("version").cast("int"),
        "status",
        F.col("changed_at").alias("valid_from"),
        F.col("after.changed_at").alias("valid_to"),
        (F.coalesce("after.place", F.col("last") + 1) - F.col("place")).alias(
            "snapshots"
        ),
        F.isnull("after").alias("is_current"),
    )


def get_statuses_as_of(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return an envelope's actual status and last delivered status as of each request.

    Both as-of joins run in one scan: changes, deliveries and requests are unioned into a timeline,
    where a request sorts after events with the same timestamp and takes the latest prior snapshots.
    """
    lookups = (
        requests.select("envelope_id", F.col("requested_at").alias("at"))
        .dropna()
        .distinct()
    )
    seq = F.col("seq")
    snapshot_events = F.array(
        F.struct(F.col("changed_at").alias("at"), F.lit("change").alias("event")),
        F.struct(F.col("fetched_at").alias("at"), F.lit("delivery").alias("event")),
    )
    # Checkpointing the ids lets AQE split a join skewed by an envelope stuck in an update loop.
    requested_ids = materialize(requests.select("envelope_id").distinct())
    events = (
        snapshots.join(requested_ids, "envelope_id", "semi")
        .select("envelope_id", seq, "status", F.inline(snapshot_events))
        .where(F.isnotnull("at"))
        .unionByName(
            lookups.withColumn("event", F.lit("request")), allowMissingColumns=True
        )
    )
    event = F.col("event")
    timeline = ordered_groups(events, ["envelope_id"], ["at", "event", "seq"]).scan(
        actual=running_max(F.when(event == "change", F.struct("at", seq, "status"))),
        known=running_max(F.when(event == "delivery", F.struct(seq, "status"))),
    )
    return timeline.rows.where(event == "request").select(
        "envelope_id",
        F.col("at").alias("requested_at"),
        F.col("actual.seq").alias("true_seq"),
        F.col("actual.status").alias("true_status"),
        F.col("known.seq").alias("known_seq"),
        F.col("known.status").alias("known_status"),
        (~F.equal_null("actual.status", "known.status")).alias("differs"),
    )
