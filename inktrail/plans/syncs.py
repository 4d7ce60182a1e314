"""Plans that run end-to-end syncs, each in an isolated store, and publish the results."""

import uuid
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.timestamps import time_literal
from inktrail.operators.documents import validate_documents
from inktrail.plans.common import (
    read_committed_envelopes,
    read_verdicts,
    create_seeded_store,
    with_recipient_counts,
)
from inktrail.plans.dates import RUN_AT
from inktrail.quality.deliveries import find_unrecovered_envelopes
from inktrail.reports.database_views import DETAIL_VIEWS, SUMMARY_TABLES
from inktrail.reports.views import query_views
from inktrail.schemas import (
    ENVELOPE_DOCS,
    ENVELOPE_FEED,
    ENVELOPES,
    LISTING_PAGES,
    RECIPIENT_DOCS,
    RECIPIENTS,
    SYNC_STATE,
)
from inktrail.session import new_scratch_path
from inktrail.sources.database import Database, embedded_database
from inktrail.sources.feed import filter_changed_since
from inktrail.sources.inputs import read_table, read_tables
from inktrail.sources.store import Snapshot, Store
from inktrail.sources.tables import write_table
from inktrail.sync.checkpoint import LOOKBACK_DAYS, read_checkpoint, get_resume_time
from inktrail.sync.effects import diff_written_rows, rebuild_run_log, summarize_batch
from inktrail.sync.mirror import mirror_store
from inktrail.sync.remote import LandedResponses, refetch_envelopes
from inktrail.sync.repairs import restore_latest_snapshots
from inktrail.sync.runs import (
    QUARANTINE,
    ENVELOPES_WITH_LINEAGE,
    RunSummary,
    set_checkpoint,
    sync_feed,
    sync_pages,
)

MONTHLY_TREND_SQL = """
WITH pending AS (
    SELECT year_month, sum(is_pending) AS total_pending FROM vw_envelopes GROUP BY year_month
), people AS (
    SELECT left(CAST(envelope_created_at AS STRING), 7) AS year_month, count(*) AS recipient_rows
    FROM vw_recipients
    GROUP BY 1
)
SELECT months.*, pending.total_pending, coalesce(people.recipient_rows, 0) AS recipient_rows
FROM vw_monthly_volume AS months
JOIN pending ON pending.year_month <=> months.year_month
LEFT JOIN people ON people.year_month <=> months.year_month
"""


def _run_sync(data_dir: str, store: Store, now: datetime, **options) -> Snapshot:
    feed = read_table(store.spark, data_dir, ENVELOPE_FEED)
    sync_feed(
        store, feed, read_table(store.spark, data_dir, RECIPIENT_DOCS), now, **options
    )
    return store.snapshot()


def _read_pending_changes(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    since = get_resume_time(read_table(spark, data_dir, SYNC_STATE), now)
    return filter_changed_since(read_table(spark, data_dir, ENVELOPE_FEED), since)


def _diff_written_envelopes(before: Snapshot, after: Snapshot) -> DataFrame:
    written = after.read(ENVELOPES_WITH_LINEAGE).where(
        F.col("written_in") > before.number
    )
    return diff_written_rows(before.read(ENVELOPES), written)


def _with_last_sync(df: DataFrame, sync_state: DataFrame) -> DataFrame:
    return df.withColumn("last_sync_at", time_literal(read_checkpoint(sync_state)))


def paged_sync(spark: SparkSession, data_dir: str, now: datetime = RUN_AT) -> DataFrame:
    """Sync the landed pages into the stored tables and return the committed envelopes."""
    store = create_seeded_store(spark, data_dir)
    responses = read_table(spark, data_dir, LISTING_PAGES)
    sync_pages(store, responses, read_table(spark, data_dir, RECIPIENT_DOCS), now)
    snapshot = store.snapshot()
    return _with_last_sync(
        read_committed_envelopes(snapshot), snapshot.read(SYNC_STATE)
    )


def incremental_sync(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_AT,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Sync changes since the stored checkpoint and return the committed envelopes."""
    snapshot = _run_sync(
        data_dir, create_seeded_store(spark, data_dir), now, lookback_days=lookback_days
    )
    return read_committed_envelopes(snapshot, signed_count=F.count("signed_at"))


def initial_sync(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_AT,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Load the lookback period into an empty store and return the committed recipients."""
    store = Store(spark, new_scratch_path(spark, "store"))
    snapshot = _run_sync(data_dir, store, now, lookback_days=lookback_days)
    statuses = snapshot.read(ENVELOPES).select(
        "envelope_id", F.col("status").alias("envelope_status")
    )
    joined = snapshot.read(RECIPIENTS).join(statuses, "envelope_id")
    return joined.select(*RECIPIENTS.columns, "envelope_status")


def _summarize_snapshot(phase: str, state: Snapshot) -> DataFrame:
    envelopes = state.read(ENVELOPES)
    recipients = state.read(RECIPIENTS)
    checkpoint = read_checkpoint(state.read(SYNC_STATE))
    recipient_stats = recipients.agg(
        F.struct(F.count("*").alias("rows"), F.max("id").alias("key"))
    ).scalar()
    return (
        envelopes.agg(
            F.count("*").alias("envelope_rows"),
            F.count_if(F.col("status") == "completed").alias("completed_rows"),
            F.max("id").alias("max_envelope_key"),
        )
        .withColumn("people", recipient_stats)
        .select(
            F.lit(phase).alias("phase"),
            "envelope_rows",
            F.col("people.rows").alias("recipient_rows"),
            "completed_rows",
            "max_envelope_key",
            F.col("people.key").alias("max_recipient_key"),
            time_literal(checkpoint).alias("last_sync_at"),
        )
    )


def sync_restart(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Summarize committed state before a sync, after a simulated failure and after a rerun."""

    def abort_before_commit(summary: RunSummary) -> None:
        raise InterruptedError(
            f"stopped with {summary.found} documents written, uncommitted"
        )

    store = create_seeded_store(spark, data_dir)
    snapshots = {"before": store.snapshot()}
    with suppress(InterruptedError):
        _run_sync(data_dir, store, now, approve=abort_before_commit)
    snapshots["stopped"] = store.snapshot()
    snapshots["restarted"] = _run_sync(data_dir, store, now)
    return reduce(
        DataFrame.unionByName, map(_summarize_snapshot, snapshots, snapshots.values())
    )


def sync_replay(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_AT,
    rewind_to: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Sync, rewind the checkpoint, replay an hour later and return the rows the replay wrote."""
    store = create_seeded_store(spark, data_dir)
    before_replay = _run_sync(data_dir, store, now)
    set_checkpoint(store, rewind_to)
    replay_at = now + timedelta(hours=1)
    return _diff_written_envelopes(before_replay, _run_sync(data_dir, store, replay_at))


def stale_repair(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Sync, repair stale overwrites an hour later and return the restored rows."""
    store = create_seeded_store(spark, data_dir)
    before_repair = _run_sync(data_dir, store, now)
    repair_at = now + timedelta(hours=1)
    recipient_docs = read_table(spark, data_dir, RECIPIENT_DOCS)
    restore_latest_snapshots(
        store, _read_pending_changes(spark, data_dir, now), recipient_docs, repair_at
    )
    return _diff_written_envelopes(before_repair, store.snapshot())


def sync_summary(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Dry-run the next sync and summarize the documents it would find, reject and look up."""
    recipient_docs = read_table(spark, data_dir, RECIPIENT_DOCS)
    return summarize_batch(
        validate_documents(_read_pending_changes(spark, data_dir, now), recipient_docs)
    )


def hourly_sync_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a log of document and row counts for each hourly run that delivered the feed."""
    validated_docs = read_verdicts(spark, data_dir, "fetched_at")
    run_log = rebuild_run_log(validated_docs, read_table(spark, data_dir, ENVELOPES))
    return write_table(run_log, "run_log", output)


def sync_to_reports(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Sync the feed, publish the five views over that commit and query the monthly trend."""
    snapshot = _run_sync(data_dir, create_seeded_store(spark, data_dir), now)
    return query_views(
        snapshot.read(ENVELOPES), snapshot.read(RECIPIENTS), MONTHLY_TREND_SQL
    )


def envelope_refetch(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Refetch by ID and upsert envelopes whose last delivery failed, reporting each outcome."""
    store = create_seeded_store(spark, data_dir)
    validated_docs = read_verdicts(spark, data_dir, "fetched_at")
    retries = write_table(
        find_unrecovered_envelopes(validated_docs, store.read(ENVELOPES)), "retry_list"
    )
    responses = LandedResponses(
        *read_tables(spark, data_dir, ENVELOPE_DOCS, RECIPIENT_DOCS)
    )
    refetch_envelopes(store, responses, retries, now)
    snapshot = store.snapshot()
    failure_type = F.when(F.isnull("payload"), "unavailable").otherwise(F.col("stage"))
    failures = snapshot.read(QUARANTINE).select(
        "envelope_id", failure_type.alias("outcome")
    )
    outcomes = (
        retries.select("envelope_id")
        .join(failures, "envelope_id", "left")
        .fillna("synced")
    )
    envelopes = snapshot.read(ENVELOPES).join(outcomes, "envelope_id", "full")
    envelopes = envelopes.select(*ENVELOPES.columns, "outcome")
    with_counts = with_recipient_counts(
        envelopes, snapshot.read(RECIPIENTS), signed_count=F.count("signed_at")
    )
    return _with_last_sync(with_counts, snapshot.read(SYNC_STATE))


def _database(spark: SparkSession, url: str | None) -> Database:
    return Database(spark, url) if url else embedded_database(spark, uuid.uuid4().hex)


def database_publish(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Copy the three stored tables to the database at a JDBC `url` and read the envelopes back.

    If no URL is given, a new embedded database is used, as in `database_mirror` and
    `database_views`.
    """
    database = _database(spark, url)
    mirror_store(create_seeded_store(spark, data_dir), database)
    json_length = F.length("raw_json").cast("bigint")
    envelopes = database.read_table(ENVELOPES).withColumn("raw_json_chars", json_length)
    return with_recipient_counts(envelopes, database.read_table(RECIPIENTS))


def database_mirror(
    spark: SparkSession, data_dir: str, url: str | None = None, now: datetime = RUN_AT
) -> DataFrame:
    """Publish, sync, mirror only the upserted rows and return the database's envelopes."""
    store = create_seeded_store(spark, data_dir)
    database = _database(spark, url)
    initial_load = mirror_store(store, database)
    _run_sync(data_dir, store, now)
    changes = mirror_store(store, database)

    def with_match_flag(df: DataFrame, lookup: DataFrame, flag_name: str) -> DataFrame:
        return df.join(lookup.select("id", F.lit(True).alias(flag_name)), "id", "left")

    envelopes = with_match_flag(
        database.read_table(ENVELOPES), changes[ENVELOPES.name], "was_sent"
    )
    envelopes = with_match_flag(envelopes, initial_load[ENVELOPES.name], "was_there")
    action = F.when(F.isnull("was_sent"), "none").when(F.col("was_there"), "update")
    with_counts = with_recipient_counts(
        envelopes.select(
            *ENVELOPES.columns, action.otherwise("insert").alias("action")
        ),
        with_match_flag(
            database.read_table(RECIPIENTS), changes[RECIPIENTS.name], "was_sent"
        ),
        signed_count=F.count("signed_at"),
        recipients_mirrored=F.count("was_sent"),
    )
    return _with_last_sync(with_counts, database.read_table(SYNC_STATE))


def database_views(
    spark: SparkSession, data_dir: str, url: str | None = None, now: datetime = RUN_AT
) -> DataFrame:
    """Create the five database views, sync, mirror the changes and return the views' union."""
    store = create_seeded_store(spark, data_dir)
    database = _database(spark, url)
    mirror_store(store, database, views=True)
    _run_sync(data_dir, store, now)
    mirror_store(store, database)
    view_names = [*DETAIL_VIEWS, *(table.name for table in SUMMARY_TABLES)]
    views = (
        database.read(name).select(F.lit(name).alias("view_name"), "*")
        for name in view_names
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), views)
