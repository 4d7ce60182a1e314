"""End-to-end tests for sync runs against a store."""

from datetime import datetime, timedelta

import pytest

from inktrail.schemas import (
    ENVELOPE_DOCS,
    ENVELOPE_FEED,
    ENVELOPES,
    RECIPIENTS,
    SYNC_STATE,
)
from inktrail.sources.inputs import bootstrap_store
from inktrail.sources.store import Store
from inktrail.sync import checkpoint
from inktrail.sync.remote import LandedResponses, refetch_envelopes
from inktrail.sync.repairs import replay_quarantine, restore_latest_snapshots
from inktrail.sync.runs import (
    LISTINGS,
    QUARANTINE,
    RUN_LOG,
    RunSummary,
    set_checkpoint,
    sync_feed,
    sync_pages,
)
from tests.builders import (
    NOW,
    YESTERDAY,
    make_recipient_docs,
    to_json_text,
    delivery,
    document,
    make_feed,
    make_df,
    page,
    make_pages,
    response,
    collect_sorted,
)

LATER = NOW + timedelta(hours=1)


def envelopes(store):
    return collect_sorted(store.read(ENVELOPES), "id", "envelope_id", "status")


def recipients(store):
    return collect_sorted(
        store.read(RECIPIENTS), "id", "envelope_id", "recipient_id", "status"
    )


def read_stored_checkpoint(store):
    return checkpoint.read_checkpoint(store.read(SYNC_STATE))


def test_first_run_uses_lookback_and_next_resumes_from_checkpoint(spark, store):
    cutoff = NOW - timedelta(days=90)
    rows = [
        delivery(1, document("too old"), cutoff - timedelta(microseconds=1)),
        delivery(
            2, document("b", signers=["1", "2"], emailSubject="dropped later"), cutoff
        ),
        delivery(3, document("a"), None),
    ]
    first_run = sync_feed(
        store, make_df(spark, ENVELOPE_FEED.ddl, rows), make_recipient_docs(spark), NOW
    )
    rows.append(delivery(4, document("b", "completed", signers=["2", "3"]), NOW))
    second_run = sync_feed(
        store,
        make_df(spark, ENVELOPE_FEED.ddl, rows),
        make_recipient_docs(spark),
        LATER,
    )
    assert first_run == second_run == RunSummary(found=2, synced=2, errors=0)
    assert envelopes(store) == [(1, "b", "completed"), (2, "a", "sent")]
    assert (
        collect_sorted(store.read(ENVELOPES), "subject", "synced_at")
        == [(None, LATER)] * 2
    )
    assert recipients(store) == [
        (1, "b", "1", "sent"),
        (2, "b", "2", "completed"),
        (3, "a", "1", "sent"),
        (4, "b", "3", "completed"),
    ]
    assert read_stored_checkpoint(store) == LATER


def test_checkpoint_advances_after_empty_or_all_error_run(spark, store):
    assert sync_feed(
        store, make_feed(spark), make_recipient_docs(spark), YESTERDAY
    ) == RunSummary(0, 0, 0)
    assert read_stored_checkpoint(store) == YESTERDAY
    assert sync_feed(
        store, make_feed(spark, None, []), make_recipient_docs(spark), NOW
    ) == RunSummary(2, 0, 2)
    assert (read_stored_checkpoint(store), envelopes(store)) == (NOW, [])
    assert collect_sorted(store.read(RUN_LOG), "run_at", "errors") == [
        (YESTERDAY, 0),
        (NOW, 2),
    ]


def test_aborted_run_commits_nothing_and_replay_is_idempotent(spark, store):
    feed_df = make_feed(spark, document("a"), None, document("b"))
    recipient_docs_df = make_recipient_docs(spark)

    def abort_run(summary):
        raise InterruptedError(summary)

    with pytest.raises(InterruptedError):
        sync_feed(store, feed_df, recipient_docs_df, NOW, approve=abort_run)
    assert (envelopes(store), read_stored_checkpoint(store)) == ([], None)
    sync_feed(store, feed_df, recipient_docs_df, NOW)
    set_checkpoint(store, YESTERDAY)
    sync_feed(store, feed_df, recipient_docs_df, LATER)
    assert envelopes(store) == [(1, "a", "sent"), (2, "b", "sent")]
    assert recipients(store) == [(1, "a", "1", "sent"), (2, "b", "1", "sent")]
    assert collect_sorted(store.read(QUARANTINE), "seq", "stage") == [(2, "envelope")]


def test_failed_listing_is_reported_and_not_merged(spark, store):
    pages_df = make_pages(
        spark,
        response(1, 1, 0, page(2, document("a", "completed"), document("a", "sent"))),
        response(2, 2, 0, page(101, document("a", "voided"), document("b"))),
    )
    summary = sync_pages(store, pages_df, make_recipient_docs(spark), NOW)
    assert summary == RunSummary(2, 2, 0, failed_listings=1)
    assert envelopes(store) == [(1, "a", "sent")]
    assert collect_sorted(store.read(LISTINGS), "listing_id", "failed_offset") == [
        (1, None),
        (2, 100),
    ]
    assert read_stored_checkpoint(store) is None

    all_pages_df = pages_df.union(make_pages(spark, response(3, 2, 100, page(101))))
    assert sync_pages(
        store, all_pages_df, make_recipient_docs(spark), LATER
    ) == RunSummary(2, 2, 0)
    assert envelopes(store) == [(1, "a", "voided"), (2, "b", "sent")]
    assert read_stored_checkpoint(store) == LATER


def test_quarantine_replay_inserts_missing_rows_and_preserves_newer_rows(spark, store):
    partial_doc = {"envelopeId": "a", "status": "sent"}
    feed_df = make_feed(spark, partial_doc, document("a", "completed"), None)
    sync_feed(store, feed_df, make_recipient_docs(spark), NOW)
    recipient_docs_df = make_recipient_docs(
        spark, a=document("a", signers=["1", "2"])["recipients"]
    )
    assert replay_quarantine(store, recipient_docs_df, LATER) == RunSummary(2, 1, 1)
    assert envelopes(store) == [(1, "a", "completed")]
    assert recipients(store) == [(1, "a", "1", "completed"), (2, "a", "2", "sent")]
    assert collect_sorted(store.read(QUARANTINE), "seq") == [(3,)]
    assert read_stored_checkpoint(store) == NOW


@pytest.mark.parametrize("later_run", ["pages", "refetch", "restore"])
def test_quarantine_replay_preserves_writes_from_any_later_run(spark, store, later_run):
    latest_doc = document("a", "completed")
    empty_docs_df = make_recipient_docs(spark)
    rows = [
        delivery(1, latest_doc, NOW),
        delivery(2, {"envelopeId": "a", "status": "sent"}),
    ]
    feed_df = make_df(spark, ENVELOPE_FEED.ddl, rows)
    sync_feed(store, feed_df, empty_docs_df, NOW)
    if later_run == "pages":
        sync_pages(
            store,
            make_pages(spark, response(0, 1, 0, page(1, latest_doc))),
            empty_docs_df,
            NOW,
        )
    elif later_run == "refetch":
        responses_df = make_df(
            spark, ENVELOPE_DOCS.ddl, [("a", to_json_text(latest_doc))]
        )
        refetch_envelopes(
            store, LandedResponses(responses_df, empty_docs_df), responses_df, NOW
        )
    else:
        restore_latest_snapshots(store, feed_df, empty_docs_df, NOW)
    responses_df = make_recipient_docs(
        spark, a=document("a", signers=["1", "2"])["recipients"]
    )
    assert replay_quarantine(store, responses_df, LATER) == RunSummary(1, 1, 0)
    assert envelopes(store) == [(1, "a", "completed")]
    assert recipients(store) == [(1, "a", "1", "completed"), (2, "a", "2", "sent")]


def test_bootstrapped_store_continues_source_arrival_order(spark, store, tmp_path):
    for _ in range(3):
        store.begin().commit()
    sync_feed(
        store, make_feed(spark, document("a")), make_recipient_docs(spark), YESTERDAY
    )
    new_store = Store(spark, str(tmp_path / "successor"))
    bootstrap_store(new_store, store.root)
    sync_feed(
        new_store,
        make_feed(spark, None, {"envelopeId": "a"}),
        make_recipient_docs(spark),
        NOW,
    )
    replay_quarantine(
        new_store,
        make_recipient_docs(spark, a=document("a", "completed")["recipients"]),
        NOW,
    )
    assert recipients(new_store) == [(1, "a", "1", "completed")]


def test_document_synced_by_any_run_is_removed_from_quarantine(spark, store):
    feed_df = make_feed(spark, {"envelopeId": "a"}, None)
    sync_feed(store, feed_df, make_recipient_docs(spark), YESTERDAY)
    sync_feed(store, feed_df, make_recipient_docs(spark, a={"signers": []}), NOW)
    assert collect_sorted(store.read(QUARANTINE), "seq") == [(2,)]


def test_overwritten_snapshot_is_restored_once(spark, store):
    rows = [
        delivery(1, document("a", "completed"), NOW),
        delivery(2, document("a"), YESTERDAY),
    ]
    feed_df = make_df(spark, ENVELOPE_FEED.ddl, rows)
    recipient_docs_df = make_recipient_docs(spark)
    sync_feed(store, feed_df, recipient_docs_df, NOW)
    assert envelopes(store) == [(1, "a", "sent")]
    assert restore_latest_snapshots(store, feed_df, recipient_docs_df, LATER).found == 1
    assert restore_latest_snapshots(store, feed_df, recipient_docs_df, LATER).found == 0
    assert envelopes(store) == [(1, "a", "completed")]
    assert recipients(store) == [(1, "a", "1", "completed")]


@pytest.mark.parametrize("value", [None, "", "yesterday"])
def test_invalid_checkpoint_raises_instead_of_assuming_first_run(spark, value):
    with pytest.raises(ValueError, match="last_sync_at"):
        checkpoint.get_resume_time(
            make_df(spark, SYNC_STATE.ddl, [(1, "last_sync_at", value)]), NOW
        )


def test_checkpoint_upsert_preserves_other_state(spark):
    state_df = make_df(spark, SYNC_STATE.ddl, [(4, "LAST_SYNC_AT", "x")])
    inserted_df = checkpoint.with_checkpoint(state_df, NOW)
    updated_df = checkpoint.with_checkpoint(
        inserted_df, datetime(2025, 7, 2, microsecond=250_000)
    )
    assert collect_sorted(updated_df) == [
        (4, "LAST_SYNC_AT", "x"),
        (5, "last_sync_at", "2025-07-02T00:00:00.250000"),
    ]
