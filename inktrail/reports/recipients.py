"""Recipient reports. An `address` is an email normalized for case and surrounding whitespace.

Shared mailboxes can heavily skew the table, so no address is sorted in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.status import PENDING_STATUSES, has_status
from inktrail.functions.text import normalize_text
from inktrail.operators.ordered import ordered_groups, previous_row, running_sum
from inktrail.operators.ranks import exact_percentiles


def with_address(recipients: DataFrame) -> DataFrame:
    """Add the normalized email as `address` and drop recipients without one."""
    return recipients.withColumn("address", normalize_text("email")).where(
        F.isnotnull("address")
    )


def recipient_scorecard(recipients: DataFrame) -> DataFrame:
    """Summarize received, signed, declined and pending requests and time to sign per address."""
    requests = with_address(recipients)
    medians = exact_percentiles(
        requests, ["address"], "hours_to_sign", median_hours=0.5
    )
    totals = requests.groupBy("address").agg(
        F.max_by("name", F.when(F.isnotnull("name"), F.col("id"))).alias("name"),
        F.count("*").alias("requests"),
        F.count_distinct("envelope_id").alias("envelope_count"),
        F.count("signed_at").alias("signed"),
        F.count("declined_at").alias("declined"),
        F.count_if(has_status(*PENDING_STATUSES)).alias("waiting"),
        F.avg("hours_to_sign").alias("avg_hours"),
    )
    return totals.join(medians.drop("measured"), "address", "left")


def compute_queue_depths(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Count the other requests already open for the same address when each request was sent.

    A sweep line over each address's events avoids a self-join. On equal timestamps, end events
    (-1) sort before queries (0) and starts (+1), so a query counts only strictly open requests.
    """
    sent_at = F.col("sent_at")
    ended_at = F.col("ended_at")
    is_request = (
        F.isnotnull("signed_at")
        | F.isnotnull("declined_at")
        | has_status(*PENDING_STATUSES)
    )
    requests = (
        with_address(recipients)
        .where(F.isnotnull(sent_at) & is_request)
        .join(
            envelopes.select("envelope_id", "completed_at", "voided_at"),
            "envelope_id",
            "left",
        )
        .withColumn(
            "ended_at", F.least("signed_at", "declined_at", "completed_at", "voided_at")
        )
    )

    def build_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("step"))

    has_duration = F.isnull(ended_at) | (ended_at > sent_at)
    event_array = F.array(
        build_event(F.when(has_duration, ended_at), -1),
        build_event(sent_at, 0),
        build_event(F.when(has_duration, sent_at), 1),
    )
    events = requests.select("id", "address", ended_at, F.inline(event_array))
    timeline = ordered_groups(
        events.where(F.isnotnull("at")), ["address"], ["at", "step", "id"]
    )
    return (
        timeline.scan(queue_depth=running_sum(F.col("step")))
        .rows.where(F.col("step") == 0)
        .select(
            "id", "address", F.col("at").alias("sent_at"), "ended_at", "queue_depth"
        )
    )


def sessionize_signatures(
    recipients: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each address's signatures into sessions, split by inactivity longer than `gap`."""
    signatures = (
        with_address(recipients)
        .where(F.isnotnull("signed_at"))
        .select("address", "signed_at", "id", "envelope_id")
    )
    is_same_session = F.col("signed_at") - F.col("before.signed_at") <= F.lit(gap)
    sessionized = (
        ordered_groups(signatures, ["address"], ["signed_at", "id"])
        .scan(before=previous_row("signed_at"))
        .scan(session_no=running_sum(F.when(is_same_session, 0).otherwise(1)))
    )
    session_no = F.col("session_no").cast("int").alias("session_no")
    return sessionized.rows.groupBy("address", session_no).agg(
        F.min("signed_at").alias("started_at"),
        F.max("signed_at").alias("ended_at"),
        F.count("*").alias("signatures"),
        F.count_distinct("envelope_id").alias("envelope_count"),
    )
