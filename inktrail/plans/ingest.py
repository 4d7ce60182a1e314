"""Individual sync steps: scan, look up, flatten, quarantine and upsert."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.timestamps import time_literal
from inktrail.operators import documents
from inktrail.operators.merge import upsert
from inktrail.plans.common import read_snapshots, read_verdicts
from inktrail.plans.dates import RUN_AT
from inktrail.schemas import (
    ENVELOPE_FEED,
    ENVELOPES,
    LISTING_PAGES,
    LOOKUP_REQUESTS,
    RECIPIENT_DOCS,
    RECIPIENTS,
    SYNC_STATE,
)
from inktrail.session import materialize
from inktrail.sources import feed, pages
from inktrail.sources.inputs import read_table, read_tables
from inktrail.sources.remote import format_from_date
from inktrail.sources.tables import empty_table, write_table
from inktrail.sync.checkpoint import get_resume_time, with_checkpoint
from inktrail.sync.runs import report_failed_listings


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document from complete listings, and report failed listings."""
    responses = read_table(spark, data_dir, LISTING_PAGES)
    pagination = pages.trace_pagination(pages.with_page_headers(responses))
    report_failed_listings(write_table(pages.audit_listings(pagination), "listings"))
    listed_docs = feed.with_id_and_status(
        pages.extract_listed_documents(responses, pagination)
    )
    return listed_docs.select("listing_id", "page_no", "pos", "envelope_id", "payload")


def listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each listing for completeness, missing documents and where pagination failed."""
    headers = pages.with_page_headers(read_table(spark, data_dir, LISTING_PAGES))
    return pages.audit_listings(pages.trace_pagination(headers))


def changed_since(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 4, 2, microsecond=750_000),
    statuses: tuple[str, ...] = (feed.ANY_STATUS, "completed"),
) -> DataFrame:
    """Return snapshots changed since the given time, with one row per matching status filter."""
    return feed.changes_since(
        read_table(spark, data_dir, ENVELOPE_FEED), since, *statuses
    )


def envelope_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last delivered document for each requested envelope ID."""
    return feed.look_up_envelopes(
        *read_tables(spark, data_dir, LOOKUP_REQUESTS, ENVELOPE_FEED)
    )


def recipient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipients document for each requested envelope ID."""
    return feed.look_up_recipients(
        *read_tables(spark, data_dir, LOOKUP_REQUESTS, RECIPIENT_DOCS)
    )


def flatten_envelopes(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Flatten accepted snapshots into typed envelope rows with hours to sign and raw JSON."""
    return documents.envelope_rows(read_snapshots(spark, data_dir), now, "seq")


def flatten_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the recipients of valid snapshots into typed rows with their merge order."""
    return documents.recipient_rows(read_verdicts(spark, data_dir, "recipients"), "seq")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope timestamp in the feed in raw, parsed and ISO 8601 form."""
    return documents.time_fields(read_table(spark, data_dir, ENVELOPE_FEED))


def recipient_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each accepted snapshot's recipients as embedded, looked up or unavailable."""
    return documents.recipient_sources(
        *read_tables(spark, data_dir, ENVELOPE_FEED, RECIPIENT_DOCS)
    )


def rejected_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid snapshots to a quarantine table with the failure stage and reason."""
    rejects = documents.find_rejects(
        *read_tables(spark, data_dir, ENVELOPE_FEED, RECIPIENT_DOCS)
    )
    return write_table(rejects, "quarantine", output)


def upsert_envelopes(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Upsert the full feed into the envelopes table, write it and return it without raw JSON."""
    existing = read_table(spark, data_dir, ENVELOPES)
    changes = materialize(flatten_envelopes(spark, data_dir, now))
    merged = upsert(existing, changes, ENVELOPES.unique, ["seq"])
    merged = merged.withColumnRenamed("seq", "source_seq")
    return write_table(merged, "envelopes", output).drop("raw_json")


def upsert_recipients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert recipients from all valid snapshots and write the resulting recipients table."""
    existing = read_table(spark, data_dir, RECIPIENTS)
    changes = materialize(flatten_recipients(spark, data_dir))
    merged = upsert(existing, changes, RECIPIENTS.unique, ["seq", "pos"])
    merged = merged.drop("pos").withColumnRenamed("seq", "source_seq")
    return write_table(merged, "recipients", output)


def sync_checkpoint(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_AT.replace(microsecond=250_000),
) -> DataFrame:
    """Return the resume time and updated state for a run at `now`, from stored and empty state."""

    def advance_checkpoint(scenario: str, state: DataFrame) -> DataFrame:
        since = get_resume_time(state, now)
        return write_table(with_checkpoint(state, now), SYNC_STATE.name).select(
            F.lit(scenario).alias("scenario"),
            *SYNC_STATE.columns,
            time_literal(since).alias("resume_at"),
            F.lit(format_from_date(since)).alias("from_date"),
        )

    resumed = advance_checkpoint("stored", read_table(spark, data_dir, SYNC_STATE))
    return resumed.unionByName(
        advance_checkpoint("first_run", empty_table(spark, SYNC_STATE))
    )
