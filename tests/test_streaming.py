"""Tests for streaming jobs with restarts, replayed batches and late data."""

import shutil
from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from inktrail.reports.running_totals import read_monthly_volume
from inktrail.schemas import ENVELOPE_FEED, ENVELOPES, LISTING_PAGES, RECIPIENTS
from inktrail.sources.store import Store, Transaction
from inktrail.streaming import alerts, metrics
from inktrail.streaming.base import read_parquet_stream
from inktrail.streaming.sync import start_feed_sync, start_page_sync
from inktrail.sync.runs import LISTINGS, QUARANTINE, RUN_LOG
from tests.builders import (
    NOW,
    make_recipient_docs,
    delivery,
    document,
    make_envelopes,
    make_feed,
    page,
    response,
    collect_sorted,
    write_parquet_file,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that writes any rows to one landing file, then runs a job to completion."""
    file_ids = count()
    landing_dir = tmp_path / "landing"

    def land_and_run(start_query, *rows, table=ENVELOPE_FEED):
        if rows:
            write_parquet_file(landing_dir / f"{next(file_ids)}.parquet", table, rows)
        start_query(
            read_parquet_stream(spark, str(landing_dir), table), store
        ).awaitTermination()

    return land_and_run


def deliver_with_crash(deliver, start_query, *rows, committed):
    """Simulate a crash just before or after the job commits, then restart the job."""
    original_commit = Transaction.commit

    def crash_on_commit(txn):
        if committed:
            original_commit(txn)
        raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", crash_on_commit)
        deliver(start_query, *rows)
    deliver(start_query)


@pytest.mark.parametrize("committed", [False, True])
def test_replayed_batch_is_applied_exactly_once(spark, store, deliver, committed):
    start_query = partial(
        start_feed_sync, recipient_docs=lambda: make_recipient_docs(spark)
    )
    rows = delivery(1, document("a")), delivery(2, None)
    deliver_with_crash(deliver, start_query, *rows, committed=committed)
    assert collect_sorted(store.read(ENVELOPES), "id", "envelope_id") == [(1, "a")]
    assert collect_sorted(store.read(QUARANTINE), "seq") == [(2,)]
    assert collect_sorted(store.read(RUN_LOG), "found") == [(2,)]


def test_missing_stream_checkpoint_fails_instead_of_skipping_files(
    spark, store, deliver, tmp_path
):
    start_query = partial(
        metrics.start_sync_health, recipient_docs=lambda: make_recipient_docs(spark)
    )
    deliver(start_query, delivery(1, document("a")))
    copy_dir = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(StreamingQueryException, match="ProgressMismatchError"):
        deliver(
            lambda feed_df, _: start_query(feed_df, Store(spark, str(copy_dir))),
            delivery(2, document("b")),
        )


def test_out_of_order_batch_does_not_overwrite_newer_rows(spark, store, deliver):
    start_query = partial(
        start_feed_sync, recipient_docs=lambda: make_recipient_docs(spark)
    )
    deliver(start_query, delivery(9, document("a", "completed")))
    deliver(start_query, delivery(4, document("a", signers=["1", "2"])))
    assert collect_sorted(store.read(ENVELOPES), "status") == [("completed",)]
    assert collect_sorted(store.read(RECIPIENTS), "id", "status") == [
        (1, "completed"),
        (2, "sent"),
    ]


def test_query_stays_active_with_trigger_interval(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    feed_df = read_parquet_stream(spark, str(landing_dir), ENVELOPE_FEED)
    query = start_feed_sync(
        feed_df, store, lambda: make_recipient_docs(spark), interval="1 second"
    )
    try:
        make_feed(spark, document("a")).write.mode("append").parquet(str(landing_dir))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted(store.read(ENVELOPES), "envelope_id") == [("a",)]


def test_listing_is_merged_only_after_last_page_arrives(spark, store, deliver):
    start_query = partial(
        start_page_sync, recipient_docs=lambda: make_recipient_docs(spark)
    )
    deliver_pages = partial(deliver, start_query, table=LISTING_PAGES)
    deliver_pages(
        response(1, 1, 0, page(101, document("a"), document("b"))),
        response(2, 2, 0, page(1, document("a", "completed"))),
        response(3, 3, 0, page(101, document("never"))),
    )
    assert collect_sorted(store.read(ENVELOPES), "envelope_id") == [("a",)]
    deliver_pages(
        response(4, 1, 100, page(101, None)),
        response(5, 2, 0, page(1, document("a", "voided"))),
    )
    merged = collect_sorted(store.read(ENVELOPES), "envelope_id", "status")
    assert merged == [("a", "completed"), ("b", "sent")]
    assert collect_sorted(
        store.read(LISTINGS).where("outcome = 'failed'"), "listing_id"
    ) == [(3,)]
    assert collect_sorted(store.read(QUARANTINE), "seq") == [(4,)]


def test_live_totals_retract_previous_version(spark, store, deliver):
    existing_df = make_envelopes(spark, [{"status": "sent", "created_at": NOW}])
    start_query = partial(metrics.start_live_totals, envelopes=existing_df)
    deliver(
        start_query,
        delivery(9, document("e1", "completed", createdDateTime="2025-01-05")),
    )
    deliver(
        start_query, delivery(4, document("e1", "voided")), delivery(5, document("new"))
    )
    assert collect_sorted(store.read(metrics.LIVE_KPIS)) == [
        (2, 1, 0, 0, 1, 50.0, None)
    ]
    monthly_df = read_monthly_volume(store.snapshot())
    assert collect_sorted(monthly_df, "year_month", "total_sent") == [
        (None, 1),
        ("2025-01", 1),
    ]


def test_change_is_counted_once_after_crash_and_redelivery(store, deliver):
    start_query = metrics.start_hourly_changes
    deliver_with_crash(
        deliver, start_query, delivery(1, document("a"), NOW), committed=True
    )
    later = NOW + timedelta(minutes=59)
    deliver(
        start_query, delivery(2, document("a"), NOW), delivery(3, document("a"), later)
    )
    assert collect_sorted(store.read(metrics.HOURLY_CHANGES)) == [(NOW, "sent", 2, 1)]


def test_status_state_persists_across_restart(spark, store, deliver):
    start_query = partial(
        alerts.start_status_transitions, envelopes=make_envelopes(spark, [{}])
    )
    deliver(
        start_query,
        delivery(1, document("e1", None)),
        delivery(2, document("new", None)),
    )
    deliver(
        start_query, delivery(3, document("new", None)), delivery(4, document("e1"))
    )
    transitions = collect_sorted(
        store.read(alerts.STATUS_TRANSITIONS), "seq", "is_new", "to_status"
    )
    assert transitions == [(2, True, None), (4, False, "sent")]


def test_overdue_alert_fires_on_event_time_and_is_retracted_by_late_data(
    store, deliver
):
    start_query = alerts.start_overdue_alerts
    due_at = NOW + timedelta(hours=72)
    deliver(
        start_query,
        delivery(1, document("a"), NOW),
        delivery(2, document("b", "created"), due_at),
    )
    assert store.read(alerts.OVERDUE_ALERTS).isEmpty()
    deliver(
        start_query,
        delivery(3, document("b", "created"), due_at + timedelta(microseconds=1)),
    )
    assert collect_sorted(store.read(alerts.OVERDUE_ALERTS)) == [
        ("a", NOW, due_at, None)
    ]
    deliver(start_query, delivery(4, document("a", "completed"), due_at))
    assert store.read(alerts.OVERDUE_ALERTS).isEmpty()
