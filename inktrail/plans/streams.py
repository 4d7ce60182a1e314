"""Plans that replay recorded deliveries through streaming jobs, restarting between batches."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from inktrail.plans.common import read_committed_envelopes, create_seeded_store
from inktrail.plans.dates import RUN_AT
from inktrail.schemas import (
    ENVELOPE_FEED,
    ENVELOPES,
    LISTING_PAGES,
    RECIPIENT_DOCS,
    RECIPIENTS,
)
from inktrail.sources.inputs import read_table
from inktrail.sources.store import Snapshot
from inktrail.streaming import alerts, metrics
from inktrail.streaming.base import replay
from inktrail.streaming.sync import start_feed_sync, start_page_sync
from inktrail.sync.runs import LISTINGS, report_failed_listings


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    **arguments
) -> Snapshot:
    store = create_seeded_store(spark, data_dir)
    feed = read_table(spark, data_dir, ENVELOPE_FEED)
    replay(feed, ENVELOPE_FEED, "seq", partial(start, store=store, **arguments))
    return store.snapshot()


def streaming_sync(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Stream the feed into the stored tables and return the final envelopes."""
    read_docs = partial(read_table, spark, data_dir, RECIPIENT_DOCS)
    return read_committed_envelopes(
        _replay_feed(
            spark,
            data_dir,
            start_feed_sync,
            recipient_docs=read_docs,
            clock=lambda: now,
        )
    )


def streaming_page_sync(
    spark: SparkSession, data_dir: str, now: datetime = RUN_AT
) -> DataFrame:
    """Stream the landed pages into the stored tables and return the final recipients."""
    store = create_seeded_store(spark, data_dir)
    read_docs = partial(read_table, spark, data_dir, RECIPIENT_DOCS)
    start = partial(
        start_page_sync, store=store, recipient_docs=read_docs, clock=lambda: now
    )
    replay(read_table(spark, data_dir, LISTING_PAGES), LISTING_PAGES, "page_no", start)
    snapshot = store.snapshot()
    report_failed_listings(snapshot.read(LISTINGS))
    return snapshot.read(RECIPIENTS)


def streaming_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard KPIs from the streamed feed and return the final row."""
    envelopes = read_table(spark, data_dir, ENVELOPES)
    snapshot = _replay_feed(
        spark, data_dir, metrics.start_live_totals, envelopes=envelopes
    )
    return snapshot.read(metrics.LIVE_KPIS)


def streaming_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct changes in the stream per hour and status."""
    return _replay_feed(spark, data_dir, metrics.start_hourly_changes).read(
        metrics.HOURLY_CHANGES
    )


def streaming_sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's error rate and delivery lag over sliding 24-hour windows."""
    read_docs = partial(read_table, spark, data_dir, RECIPIENT_DOCS)
    snapshot = _replay_feed(
        spark, data_dir, metrics.start_sync_health, recipient_docs=read_docs
    )
    return snapshot.read(metrics.SYNC_HEALTH)


def streaming_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event for each delivery that changed an envelope's known status."""
    envelopes = read_table(spark, data_dir, ENVELOPES)
    snapshot = _replay_feed(
        spark, data_dir, alerts.start_status_transitions, envelopes=envelopes
    )
    return snapshot.read(alerts.STATUS_TRANSITIONS)


def streaming_overdue_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for envelopes with no terminal status after 72 hours."""
    return _replay_feed(spark, data_dir, alerts.start_overdue_alerts).read(
        alerts.OVERDUE_ALERTS
    )
