"""Data quality checks on the stored tables and the feed, and history that the upsert discards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from inktrail.plans.common import read_snapshots, read_verdicts
from inktrail.plans.dates import RUN_AT
from inktrail.plans.ingest import flatten_envelopes
from inktrail.quality import deliveries, drift, tables
from inktrail.schemas import (
    ENVELOPE_FEED,
    ENVELOPES,
    LOOKUP_REQUESTS,
    SYNC_STATE,
    SYNCED_TABLES,
)
from inktrail.sources.inputs import read_envelopes_and_recipients, read_table
from inktrail.sources.tables import write_table
from inktrail.sync import backfill, effects, history
from inktrail.sync.checkpoint import get_resume_time


def sync_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that merging the feed would insert and the columns it would update."""
    stored = read_table(spark, data_dir, ENVELOPES)
    return effects.preview_merge(stored, flatten_envelopes(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key and string length constraint violations that a strict database would reject."""
    stored = {table.name: read_table(spark, data_dir, table) for table in SYNCED_TABLES}
    return tables.audit_constraints(**stored)


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find envelopes whose status, timestamps and recipients are inconsistent."""
    return tables.audit_consistency(*read_envelopes_and_recipients(spark, data_dir))


def reject_retry_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the list of envelopes to refetch because their latest delivery failed."""
    validation_results = read_verdicts(spark, data_dir, "fetched_at")
    retries = deliveries.find_unrecovered_envelopes(
        validation_results, read_table(spark, data_dir, ENVELOPES)
    )
    return write_table(retries, "retry_list", output)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find envelopes where a stale, late-arriving snapshot overwrote a newer one."""
    return deliveries.find_stale_overwrites(read_snapshots(spark, data_dir))


def missed_changes(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Find envelopes with late-arriving snapshots that a sync from the stored checkpoint skips."""
    checkpoint = get_resume_time(read_table(spark, data_dir, SYNC_STATE), now)
    return deliveries.find_missed_changes(read_snapshots(spark, data_dir), checkpoint)


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find envelopes that the service redelivered unchanged."""
    return deliveries.find_duplicate_deliveries(read_snapshots(spark, data_dir))


def unstored_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients in the raw JSON whose type the sync does not store."""
    return tables.find_unstored_recipients(read_table(spark, data_dir, ENVELOPES))


def removed_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored recipients that are no longer listed on their envelope."""
    return tables.find_removed_recipients(
        *read_envelopes_and_recipients(spark, data_dir)
    )


def raw_field_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write envelopes with five fields backfilled from raw JSON; return the keys and new fields."""
    fields = ("template_id", "declined_at", "blurb_chars", "department", "cost_center")
    backfilled = backfill.with_raw_json_fields(
        read_table(spark, data_dir, ENVELOPES), *fields
    )
    return write_table(backfilled, "envelopes", output).select(
        "id", "envelope_id", *fields
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every key path and type in the feed to detect schema drift."""
    return drift.profile_payloads(read_table(spark, data_dir, ENVELOPE_FEED))


def status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each envelope's statuses as validity intervals."""
    intervals = history.build_status_intervals(read_snapshots(spark, data_dir))
    return write_table(intervals, "status_history", output)


def envelope_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's actual and delivered status as of each lookup request."""
    requests = read_table(spark, data_dir, LOOKUP_REQUESTS)
    return history.get_statuses_as_of(requests, read_snapshots(spark, data_dir))
