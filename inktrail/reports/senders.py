"""Sender reports. A `sender` is an email normalized for case and surrounding whitespace."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.status import has_status
from inktrail.functions.text import normalize_text
from inktrail.functions.timestamps import month_label, seconds_between
from inktrail.operators.ordered import ordered_groups, previous_row
from inktrail.operators.ranks import rank_by_count
from inktrail.reports.recipients import with_address
from inktrail.reports.views import creation_month
from inktrail.session import materialize
from inktrail.sync.backfill import with_raw_json_fields

# A day is a spike if it reaches this count and exceeds this multiple of the prior 28-day average.
SPIKE_MIN_COUNT = 3
SPIKE_FACTOR = 4


def with_sender(envelopes: DataFrame) -> DataFrame:
    """Add the normalized sender email as `sender` and drop envelopes without one."""
    return envelopes.withColumn("sender", normalize_text("sender_email")).where(
        F.isnotnull("sender")
    )


def daily_counts(envelopes: DataFrame) -> DataFrame:
    """Count the envelopes `created` per `sender` and `day`, omitting inactive days."""
    return (
        with_sender(envelopes)
        .where(F.isnotnull("created_at"))
        .groupBy("sender", F.col("created_at").cast("date").alias("day"))
        .agg(F.count("*").alias("created"))
    )


def monthly_top_senders(envelopes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top senders, including ties, with their share and prior-month rank."""
    counts = materialize(
        with_sender(envelopes)
        .where(F.isnotnull("created_at"))
        .groupBy(creation_month(), "sender")
        .agg(F.count("*").alias("total_sent"))
    )
    ranked = rank_by_count(counts, "year_month", "total_sent")
    next_month = month_label(F.add_months(F.col("year_month").cast("date"), 1))
    previous_ranks = ranked.select(
        next_month.alias("year_month"), "sender", F.col("rank").alias("previous_rank")
    )
    return (
        ranked.where(F.col("rank") <= top_n)
        .join(previous_ranks, ["year_month", "sender"], "left")
        .withColumnRenamed("rank", "sender_rank")
        .select(
            "year_month",
            "sender",
            "total_sent",
            "sender_rank",
            "share_pct",
            "previous_rank",
        )
    )


def rolling_volume(envelopes: DataFrame) -> DataFrame:
    """Compute rolling volumes per sender and active day, and flag spikes.

    The window runs over one pre-aggregated row per day, regardless of a sender's volume.
    """
    window = Window.partitionBy("sender").orderBy("day_no")
    created = F.col("created")
    prior_count = F.col("prior_28_days")
    return (
        daily_counts(envelopes)
        .withColumn("day_no", F.unix_date("day"))
        .select(
            "sender",
            "day",
            created,
            F.sum(created).over(window.rangeBetween(-6, 0)).alias("last_7_days"),
            (F.sum(created).over(window.rangeBetween(-28, 0)) - created).alias(
                "prior_28_days"
            ),
            F.datediff("day", F.lag("day").over(window)).alias("days_since_previous"),
        )
        .withColumn(
            "is_spike",
            (created >= SPIKE_MIN_COUNT) & (28 * created > SPIKE_FACTOR * prior_count),
        )
    )


def department_scorecard(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Summarize volume, completions, declines and time to sign by department and creation month."""
    recipient_stats = recipients.groupBy("envelope_id").agg(
        F.count("*").alias("people"),
        F.count("declined_at").alias("declines"),
        F.count("hours_to_sign").alias("timed"),
        F.sum("hours_to_sign").alias("hours"),
    )
    return (
        with_raw_json_fields(envelopes, "department")
        .join(recipient_stats, "envelope_id", "left")
        .groupBy(normalize_text("department").alias("department"), creation_month())
        .agg(
            F.count("*").alias("envelope_count"),
            F.count_if(has_status("completed")).alias("completed"),
            F.coalesce(F.sum("people"), F.lit(0)).alias("recipient_count"),
            F.coalesce(F.sum("declines"), F.lit(0)).alias("declines"),
            F.avg("hours_to_sign").alias("avg_envelope_hours"),
            F.try_divide(F.sum("hours"), F.sum("timed")).alias("avg_recipient_hours"),
        )
    )


def find_duplicate_sends(
    envelopes: DataFrame,
    recipients: DataFrame,
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find envelopes sent at most `max_gap` after one with the same sender, subject and addresses.

    Address sets are compared by size and an order-independent 128-bit digest. Unlike a collected
    list, this stays small even for an envelope with millions of addresses.
    """
    digest = (
        F.bit_xor(F.xxhash64(F.lit(half), "address")).alias(half)
        for half in ("high", "low")
    )
    address_digests = (
        with_address(recipients)
        .select("envelope_id", "address")
        .distinct()
        .groupBy("envelope_id")
        .agg(F.count("*").alias("address_count"), *digest)
    )
    match_keys = ["high", "low", "address_count", "sender", "subject"]
    sent = (
        with_sender(envelopes)
        .where(F.isnotnull("sent_at"))
        .join(address_digests, "envelope_id")
        .select(*match_keys, "sent_at", "id", "envelope_id")
    )
    match_groups = ordered_groups(sent, match_keys, ["sent_at", "id"])
    return (
        match_groups.scan(before=previous_row("envelope_id", "sent_at"))
        .rows.select(
            "envelope_id",
            F.col("before.envelope_id").alias("previous_envelope_id"),
            "sender",
            F.col("address_count").cast("int"),
            seconds_between(F.col("before.sent_at"), F.col("sent_at")).alias(
                "gap_seconds"
            ),
        )
        .where(F.col("gap_seconds") <= max_gap.total_seconds())
    )
