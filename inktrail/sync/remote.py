"""Sync directly from the signing service. Its responses are stored in `<store>/landing`."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.schemas import ENVELOPE_DOCS, LISTING_PAGES, RECIPIENT_DOCS, SYNC_STATE
from inktrail.sources.remote import Service, extract_changes, extract_envelopes
from inktrail.sources.store import Store
from inktrail.sync.checkpoint import LOOKBACK_DAYS, get_resume_time
from inktrail.sync.runs import REFETCH, SERVICE, RunSummary, stage_documents, sync_pages


class LandedResponses(NamedTuple):
    """Tables of the service's responses to requests by envelope id."""

    envelope_docs: DataFrame
    recipient_docs: DataFrame


def _landing_store(store: Store) -> Store:
    return Store(store.spark, f"{store.root}/landing")


def sync_remote(
    store: Store, service: Service, now: datetime, lookback_days: int = LOOKBACK_DAYS
) -> RunSummary:
    """Fetch the changes since the checkpoint, merge them, and advance the checkpoint.

    If a page cannot be fetched, the run raises and leaves the tables and checkpoint unchanged.
    """
    since = get_resume_time(store.read(SYNC_STATE), now, lookback_days)
    landed = extract_changes(_landing_store(store), service, since)
    return sync_pages(
        store, landed.read(LISTING_PAGES), landed.read(RECIPIENT_DOCS), now, SERVICE
    )


def refetch_envelopes(
    store: Store, source: Service | LandedResponses, ids: DataFrame, now: datetime
) -> RunSummary:
    """Fetch and merge the envelopes in `ids`, such as a retry list, without moving the checkpoint.

    Failed requests, invalid responses and documents for the wrong envelope are quarantined under
    the requested id. A request's position is derived from its id, so a later success clears it.
    """
    requested_ids = ids.select("envelope_id").dropna().distinct()
    if isinstance(source, Service):
        landed = extract_envelopes(_landing_store(store), source, requested_ids)
        responses = landed.read(ENVELOPE_DOCS)
        recipient_docs = landed.read(RECIPIENT_DOCS)
    else:
        responses = requested_ids.join(source.envelope_docs, "envelope_id", "left")
        recipient_docs = source.recipient_docs
    documents = responses.select(
        F.xxhash64("envelope_id").alias("seq"),
        F.hash("envelope_id").alias("item"),
        F.col("envelope_id").alias("requested_id"),
        "payload",
    )
    txn = store.begin()
    summary = stage_documents(txn, documents, recipient_docs, now, REFETCH)
    txn.commit()
    return summary
