"""Reports on signing workflow bottlenecks and failure reasons."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.status import PENDING_STATUSES, has_status
from inktrail.functions.text import normalize_prose
from inktrail.functions.timestamps import (
    HOUR,
    hours_between,
    micros_between,
    time_literal,
    whole_days_between,
)
from inktrail.operators.ordered import group_max, group_sum, ordered_groups, row_number
from inktrail.operators.ranks import rank_by_count
from inktrail.session import materialize
from inktrail.sync.backfill import with_raw_json_fields

# Business hours, Monday to Friday.
OPENING_HOUR = 9
CLOSING_HOUR = 17

_REFERENCE_MONDAY = date(2001, 1, 1)


def funnel_by_template(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Count envelopes that reached or passed each stage, with mean latencies, per template."""
    first_signatures = (
        recipients.where(F.isnotnull("signed_at"))
        .groupBy("envelope_id")
        .agg(F.min("signed_at").alias("signed_at"))
    )
    stages = ("sent", "opened", "signed", "completed")
    time_columns = ("sent_at", "delivered_at", "signed_at", "completed_at")
    sent_at = F.col("sent_at")
    return (
        with_raw_json_fields(envelopes, "template_id")
        .join(first_signatures, "envelope_id", "left")
        .groupBy("template_id")
        .agg(
            F.count("*").alias("created"),
            *(
                F.count(F.coalesce(*time_columns[i:])).alias(stage)
                for i, stage in enumerate(stages)
            ),
            F.avg(hours_between(sent_at, F.col("delivered_at"))).alias(
                "avg_hours_to_open"
            ),
            F.avg(hours_between(sent_at, F.col("signed_at"))).alias(
                "avg_hours_to_first_signature"
            ),
        )
    )


def _business_time_micros(timestamp: Column) -> Column:
    """Return business microseconds since the reference Monday; subtract two for a duration."""
    workday_micros = F.lit((CLOSING_HOUR - OPENING_HOUR) * HOUR)
    day = timestamp.cast("date")
    weekday = F.weekday(day)
    full_days = 5 * F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7) + F.least(
        weekday, F.lit(5)
    )
    micros_since_opening = (
        micros_between(day.cast("timestamp_ntz"), timestamp) - OPENING_HOUR * HOUR
    )
    intraday_micros = F.least(
        F.greatest(micros_since_opening, F.lit(0)), workday_micros
    )
    return full_days * workday_micros + F.when(weekday < 5, intraday_micros).otherwise(
        0
    )


def business_hours_turnaround(
    envelopes: DataFrame, as_of: datetime, sla_hours: float = 16
) -> DataFrame:
    """Compute business hours from send to completion (`as_of` if pending); flag SLA breaches."""
    is_open = F.isnull("completed_at")
    elapsed_micros = _business_time_micros(F.col("until")) - _business_time_micros(
        F.col("sent_at")
    )
    return (
        envelopes.where(
            F.isnotnull("sent_at") & (~is_open | has_status(*PENDING_STATUSES))
        )
        .withColumn("until", F.coalesce("completed_at", time_literal(as_of)))
        .select(
            "envelope_id",
            is_open.alias("is_open"),
            (F.greatest(elapsed_micros, F.lit(0)) / HOUR).alias("working_hours"),
        )
        .withColumn("breached", F.col("working_hours") > sla_hours)
    )


def find_blocking_recipients(
    envelopes: DataFrame, recipients: DataFrame, as_of: datetime
) -> DataFrame:
    """Find each pending envelope's first pending recipient by routing order, and the wait time."""
    sort_key = F.struct(
        F.isnull("routing_order"),
        "routing_order",
        F.isnull("sent_at"),
        "sent_at",
        "id",
        "email",
    )
    is_pending = F.col("status").isin(*PENDING_STATUSES)
    blockers = (
        recipients.where(is_pending)
        .groupBy("envelope_id")
        .agg(F.count("*").alias("waiting"), F.min(sort_key).alias("blocker"))
    )
    waiting_since = F.coalesce("blocker.sent_at", "sent_at")
    return (
        envelopes.where(is_pending)
        .join(blockers, "envelope_id", "left")
        .select(
            "envelope_id",
            "sender_email",
            F.coalesce("waiting", F.lit(0)).alias("waiting"),
            F.col("blocker.id").alias("blocker_id"),
            F.col("blocker.email").alias("blocker_email"),
            "blocker.routing_order",
            waiting_since.alias("waiting_since"),
            whole_days_between(waiting_since, time_literal(as_of)).alias(
                "days_waiting"
            ),
        )
    )


def find_expiring_envelopes(
    envelopes: DataFrame, as_of: datetime, lookahead: timedelta
) -> DataFrame:
    """Find pending envelopes that have expired by `as_of` or will expire within `lookahead`."""
    expiry_days = F.col("expire_after_days")
    expires_at = F.col("expires_at")
    return (
        with_raw_json_fields(
            envelopes.where(F.col("status").isin(*PENDING_STATUSES)),
            "expire_after_days",
        )
        .withColumn(
            "expires_at",
            F.when(expiry_days > 0, F.col("sent_at") + F.make_dt_interval(expiry_days)),
        )
        .where(expires_at <= time_literal(as_of + lookahead))
        .select("envelope_id", "sender_email", "subject", "sent_at", expires_at)
        .withColumn("is_expired", expires_at <= time_literal(as_of))
    )


def step_latencies(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Compute the latency of each routing step of completed envelopes, by total step count.

    A step consists of an envelope's signers who share a routing order and so sign in parallel.
    """
    steps = (
        recipients.dropna(subset=["routing_order", "sent_at", "signed_at"])
        .groupBy("envelope_id", "routing_order")
        .agg(
            F.count("*").alias("signatures"),
            micros_between(F.min("sent_at"), F.max("signed_at")).alias("duration"),
        )
        .join(envelopes.where(F.col("status") == "completed"), "envelope_id", "semi")
    )
    latency_key = F.struct(
        "duration", (-F.col("routing_order").cast("bigint")).alias("earliness")
    )
    ordered_steps = ordered_groups(steps, ["envelope_id"], ["routing_order"]).scan(
        step_no=row_number(),
        step_count=group_sum(F.lit(1)),
        slowest=group_max(latency_key),
    )
    hours = F.col("duration") / HOUR
    return ordered_steps.rows.groupBy(
        *(F.col(name).cast("int").alias(name) for name in ("step_count", "step_no"))
    ).agg(
        F.count("*").alias("envelope_count"),
        F.sum("signatures").alias("signatures"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
        F.count_if(latency_key == F.col("slowest")).alias("slowest_in"),
    )


def count_reasons(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Count `cases` by `kind` (void or decline) and normalized `reason` (null if missing)."""

    def select_reasons(df: DataFrame, status: str, kind: str) -> DataFrame:
        return df.where(F.col("status") == status).select(
            F.lit(kind).alias("kind"), normalize_prose(f"{kind}_reason").alias("reason")
        )

    reasons = select_reasons(envelopes, "voided", "void").union(
        select_reasons(recipients, "declined", "decline")
    )
    return reasons.groupBy("kind", "reason").agg(F.count("*").alias("cases"))


def rank_reasons(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return void and decline reasons with their share and rank within each `kind`."""
    ranked = rank_by_count(
        materialize(count_reasons(envelopes, recipients)), "kind", "cases"
    )
    return ranked.select(
        "kind", "reason", "cases", "share_pct", F.col("rank").alias("reason_rank")
    )
