"""The five views behind the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.measures import (
    envelope_tallies,
    headline_figures,
    summed_tallies,
    volume_figures,
)
from inktrail.functions.status import OUTCOME_STATUSES, outcome_flag
from inktrail.functions.timestamps import month_label


def creation_month() -> Column:
    """Return the envelope's creation month as `year_month`."""
    return month_label(F.col("created_at")).alias("year_month")


def aggregate_totals_by(envelopes: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Sum the additive envelope measures for each group."""
    return (
        envelopes.withColumns(envelope_tallies())
        .groupBy(*group_keys)
        .agg(*summed_tallies())
    )


def envelope_detail(envelopes: DataFrame) -> DataFrame:
    """Return every envelope with a 0/1 flag per outcome and its creation month."""
    return envelopes.select(
        "envelope_id",
        "subject",
        "status",
        "sender_name",
        "sender_email",
        "created_at",
        "sent_at",
        "delivered_at",
        "completed_at",
        "voided_at",
        "void_reason",
        "hours_to_sign",
        *(outcome_flag(outcome).alias(f"is_{outcome}") for outcome in OUTCOME_STATUSES),
        creation_month(),
        "synced_at",
    )


def recipient_detail(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Inner join recipients to their envelopes to add the subject, sender and status.

    Both sides are plain scans, so adaptive query execution can split skewed envelope partitions.
    """
    recipients_df = recipients.select(
        "envelope_id",
        F.col("name").alias("recipient_name"),
        F.col("email").alias("recipient_email"),
        "role_name",
        F.col("status").alias("recipient_status"),
        "routing_order",
        "sent_at",
        "delivered_at",
        "signed_at",
        "declined_at",
        "decline_reason",
        "hours_to_sign",
    )
    envelopes_df = envelopes.select(
        "envelope_id",
        "subject",
        "sender_name",
        F.col("status").alias("envelope_status"),
        F.col("created_at").alias("envelope_created_at"),
    )
    return recipients_df.join(envelopes_df, "envelope_id")


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the KPI row from one row of totals. With no envelopes, return 0 and six nulls."""
    return totals.fillna({"total_envelopes": 0}).select(*headline_figures())


def kpis(envelopes: DataFrame) -> DataFrame:
    """Return one row with counts by outcome, the completion rate and the mean time to sign."""
    return kpis_from_totals(aggregate_totals_by(envelopes))


def monthly_volume(envelopes: DataFrame) -> DataFrame:
    """Return volume, completions and mean time to sign per creation month, null month first."""
    monthly_totals = aggregate_totals_by(envelopes, creation_month())
    return monthly_totals.select("year_month", *volume_figures()).orderBy("year_month")


def sender_ranking(envelopes: DataFrame) -> DataFrame:
    """Return volume metrics per exact sender name and email, in descending order of volume."""
    sender_keys = ("sender_name", "sender_email")
    senders = aggregate_totals_by(envelopes, *sender_keys).select(
        *sender_keys, *volume_figures()
    )
    return senders.orderBy(F.desc("total_sent"), *sender_keys)


def build_views(envelopes: DataFrame, recipients: DataFrame) -> dict[str, DataFrame]:
    """Build the five views, keyed by view name."""
    return {
        "vw_envelopes": envelope_detail(envelopes),
        "vw_recipients": recipient_detail(envelopes, recipients),
        "vw_kpis": kpis(envelopes),
        "vw_monthly_volume": monthly_volume(envelopes),
        "vw_sender_ranking": sender_ranking(envelopes),
    }


def register_views(envelopes: DataFrame, recipients: DataFrame) -> None:
    """Register the five views as temp views for `spark.sql`, replacing existing ones."""
    for name, view in build_views(envelopes, recipients).items():
        view.createOrReplaceTempView(name)


def query_views(envelopes: DataFrame, recipients: DataFrame, sql: str) -> DataFrame:
    """Register the views over these tables and run `sql` against them."""
    register_views(envelopes, recipients)
    return envelopes.sparkSession.sql(sql)
