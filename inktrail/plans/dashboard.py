"""Dashboard views and the extracts and stored reports derived from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.timestamps import month_label
from inktrail.plans.common import read_snapshots
from inktrail.reports import running_totals, views
from inktrail.reports.extracts import refresh_extract
from inktrail.schemas import ENVELOPE_FEED, ENVELOPES
from inktrail.session import new_scratch_path
from inktrail.sources.inputs import read_envelopes_and_recipients, read_table
from inktrail.sources.store import Snapshot, Store
from inktrail.sources.tables import write_table

# Use a union because a second join would prevent Spark from splitting a skewed envelope key.
SENDER_BACKLOG_SQL = """
WITH open_work AS (
    SELECT envelope_id, struct(sender_name, sender_email) AS sender, 0 AS people
    FROM vw_envelopes
    WHERE is_pending = 1
    UNION ALL
    SELECT envelope_id, NULL, 1
    FROM vw_recipients
    WHERE recipient_status IN ('sent', 'delivered') AND envelope_status IN ('sent', 'delivered')
), backlog AS (
    SELECT sender.sender_name, sender.sender_email, count(*) AS pending, sum(people) AS people
    FROM (SELECT max(sender) AS sender, sum(people) AS people FROM open_work GROUP BY envelope_id)
    GROUP BY ALL
)
SELECT senders.sender_name,
       senders.sender_email,
       total_sent,
       100 * total_sent / (SELECT total_envelopes FROM vw_kpis) AS share_pct,
       avg_hours_to_sign - (SELECT avg_hours_to_sign FROM vw_kpis) AS hours_gap,
       coalesce(pending, 0) AS pending,
       coalesce(people, 0) AS waiting_recipients
FROM vw_sender_ranking AS senders
LEFT JOIN backlog
    ON backlog.sender_name <=> senders.sender_name AND backlog.sender_email <=> senders.sender_email
"""


def vw_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main dashboard table: every envelope with status flags and its creation month."""
    return views.envelope_detail(read_table(spark, data_dir, ENVELOPES))


def vw_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipient details with the envelope's subject, sender and status."""
    return views.recipient_detail(*read_envelopes_and_recipients(spark, data_dir))


def vw_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the dashboard's KPI cards."""
    return views.kpis(read_table(spark, data_dir, ENVELOPES))


def vw_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, completions and signing time for the trend chart."""
    return views.monthly_volume(read_table(spark, data_dir, ENVELOPES))


def vw_sender_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, completions and signing time per sender for the sender ranking."""
    return views.sender_ranking(read_table(spark, data_dir, ENVELOPES))


def sql_over_views(
    spark: SparkSession, data_dir: str, sql: str = SENDER_BACKLOG_SQL
) -> DataFrame:
    """Query the five views; by default, return each sender's share, signing time and backlog."""
    return views.query_views(*read_envelopes_and_recipients(spark, data_dir), sql)


def report_extract_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the extract of the five views at `output`, and return its manifest."""
    return refresh_extract(
        output or new_scratch_path(spark, "extract"),
        *read_envelopes_and_recipients(spark, data_dir)
    )


def monthly_volume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored monthly report from the feed, one load month at a time.

    Returns the report as committed after each load.
    """

    def read_report(month: str | None, snapshot: Snapshot) -> DataFrame:
        volume = running_totals.read_monthly_volume(snapshot)
        return volume.select(F.lit(month).cast("string").alias("load_month"), "*")

    load_month = month_label(F.col("fetched_at"))
    months = (
        read_table(spark, data_dir, ENVELOPE_FEED)
        .agg(F.collect_set(load_month))
        .first()[0]
    )
    snapshots = read_snapshots(spark, data_dir).withColumn("load", load_month)
    facts = running_totals.extract_facts(snapshots, "load")
    facts = write_table(facts, "loads", partition_by=["load"])
    store = Store(spark, new_scratch_path(spark, "totals"))
    running_totals.initialize_totals(store, read_table(spark, data_dir, ENVELOPES))
    reports = [read_report(None, store.snapshot()).limit(0)]
    for month in sorted(months):
        transaction = store.begin()
        running_totals.stage_load(transaction, facts.where(F.col("load") == month))
        reports.append(read_report(month, transaction.commit()))
    return reduce(DataFrame.unionByName, reports)
