"""Repair runs that correct the results of earlier syncs. None of them moves the checkpoint."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.operators.documents import accepted_envelopes
from inktrail.quality.deliveries import find_stale_overwrites
from inktrail.sources.store import Store
from inktrail.sync.runs import (
    DOCUMENT_ORDER,
    FEED,
    QUARANTINE,
    REFETCH,
    ENVELOPES_WITH_LINEAGE,
    RunSummary,
    documents_from_feed,
    is_ahead_in_origin,
    stage_documents,
)


def _arrived_later(row: Column, document: Column) -> Column:
    def arrival_key(record: Column) -> Column:
        return F.struct(*(record[name] for name in DOCUMENT_ORDER))

    return (arrival_key(row) > arrival_key(document)) | is_ahead_in_origin(
        row, document
    )


def replay_quarantine(
    store: Store, recipient_docs: DataFrame, now: datetime
) -> RunSummary:
    """Retry the failed stage of each quarantined document, for example after a lookup outage.

    Documents that pass are removed from quarantine. They keep their original arrival order, so
    they never overwrite a row written by a later document from any origin, or by a later repair.
    """
    txn = store.begin()
    documents = txn.read(QUARANTINE).select(
        "origin",
        *DOCUMENT_ORDER,
        "payload",
        F.when(F.col("origin") == REFETCH, F.col("envelope_id")).alias("requested_id"),
        (F.col("stage") == "recipients").alias("envelope_done"),
    )
    summary = stage_documents(
        txn, documents, recipient_docs, now, QUARANTINE.name, _arrived_later
    )
    txn.commit()
    return summary


def restore_latest_snapshots(
    store: Store, feed: DataFrame, recipient_docs: DataFrame, now: datetime
) -> RunSummary:
    """Reapply the latest snapshot wherever a stale, late-arriving one in `feed` overwrote it.

    Only rows that still come from the stale snapshot are updated, so the repair is idempotent.
    """
    txn = store.begin()
    applied = txn.read(ENVELOPES_WITH_LINEAGE).where(F.col("origin") == FEED)
    stale = find_stale_overwrites(accepted_envelopes(feed)).join(
        applied.select(F.col("seq").alias("applied_seq")), "applied_seq", "semi"
    )
    latest = feed.join(stale.select(F.col("newest_seq").alias("seq")), "seq", "semi")
    summary = stage_documents(
        txn, documents_from_feed(latest), recipient_docs, now, FEED
    )
    txn.commit()
    return summary
