"""Structured Streaming sync from the change feed or from landed listing pages."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inktrail.schemas import LISTING_PAGES
from inktrail.session import run_concurrently
from inktrail.sources.files import scratch_folder
from inktrail.sources.pages import (
    extract_listed_documents,
    with_page_headers,
    trace_pagination,
)
from inktrail.sources.store import Store, Transaction
from inktrail.sources.tables import write_table
from inktrail.streaming.base import start_job
from inktrail.sync.checkpoint import utc_now
from inktrail.sync.runs import (
    FEED,
    PAGES,
    documents_from_feed,
    is_ahead_in_origin,
    documents_from_pages,
    stage_documents,
    stage_listings,
    filter_unmerged_responses,
)

# Responses whose listing was still incomplete at the end of their micro-batch, with their headers.
BUFFERED_PAGES = LISTING_PAGES.widened(
    is_good="boolean", total="bigint", documents="int"
).named("held_pages")


def start_feed_sync(
    feed: DataFrame,
    store: Store,
    recipient_docs: Callable[[], DataFrame],
    clock: Callable[[], datetime] = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of a feed stream into the store, with no cutoff for late snapshots.

    `recipient_docs` is called once per micro-batch to pick up newly landed responses.
    """

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        documents = documents_from_feed(batch)
        stage_documents(
            txn, documents, recipient_docs(), clock(), FEED, is_ahead_in_origin
        )

    return start_job(feed, store, "feed_sync", stage_batch, interval)


def stage_pages(
    txn: Transaction, responses: DataFrame, recipient_docs: DataFrame, now: datetime
) -> None:
    """Merge the listings that `responses` complete, and buffer the pages of incomplete ones.

    A listing with a missing page is recorded in `LISTINGS` as failed. Responses for an already
    merged listing are either duplicates or past its last page, and are ignored.
    """
    listing_id = F.col("listing_id")
    with scratch_folder(txn.store.spark) as scratch_dir:
        with_headers = with_page_headers(
            filter_unmerged_responses(txn, responses, PAGES)
        )
        new_pages = write_table(with_headers, "pages", f"{scratch_dir}/pages")
        # This range predicate is pushed down to the scan, which skips the files of older listings.
        in_range = listing_id.between(
            *new_pages.agg(F.min(listing_id), F.max(listing_id)).first()
        )
        buffered = txn.read(BUFFERED_PAGES).where(in_range)
        prior_pages = buffered.join(
            new_pages.select(listing_id).distinct(), "listing_id", "semi"
        )
        pages = new_pages.unionByName(prior_pages)
        pagination = trace_pagination(pages)
        documents = documents_from_pages(extract_listed_documents(pages, pagination))

        def buffer_incomplete_listings() -> None:
            incomplete = stage_listings(txn, pagination, PAGES).where(
                F.col("outcome") == "failed"
            )
            txn.append(BUFFERED_PAGES, new_pages.join(incomplete, "listing_id", "semi"))

        run_concurrently(
            responses.sparkSession,
            lambda: stage_documents(
                txn, documents, recipient_docs, now, PAGES, is_ahead_in_origin
            ),
            buffer_incomplete_listings,
        )


def start_page_sync(
    responses: DataFrame,
    store: Store,
    recipient_docs: Callable[[], DataFrame],
    clock: Callable[[], datetime] = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each listing in a stream of landed responses once all its pages have arrived."""

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        stage_pages(txn, batch, recipient_docs(), clock())

    return start_job(responses, store, "page_sync", stage_batch, interval)
