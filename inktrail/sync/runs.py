"""Sync runs: validate documents, merge them, and commit the rows and checkpoint atomically.

`now` is the run's start time. It timestamps the written rows and becomes the checkpoint,
so a change made while the run is in progress is picked up by the next one.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.timestamps import time_literal
from inktrail.operators.documents import (
    envelope_rows,
    parse_documents,
    recipient_rows,
    reject_rows,
    resolve_recipients,
    with_requested_ids,
)
from inktrail.operators.merge import plan_merge
from inktrail.schemas import ENVELOPES, RECIPIENTS, SYNC_STATE, Table
from inktrail.session import materialize, run_concurrently
from inktrail.sources.feed import filter_changed_since
from inktrail.sources.files import scratch_folder
from inktrail.sources.pages import (
    audit_listings,
    extract_listed_documents,
    with_page_headers,
    trace_pagination,
)
from inktrail.sources.store import Snapshot, Store, Transaction
from inktrail.sources.tables import single_row, write_table
from inktrail.sync.checkpoint import LOOKBACK_DAYS, get_resume_time, with_checkpoint

log = logging.getLogger(__name__)

# Document origins: the feed, landed pages, pages fetched from the service, or requests by id.
FEED = "feed"
PAGES = "pages"
SERVICE = "service"
REFETCH = "refetch"

# A document's position: the commit in which it arrived, its feed row or page, and its index
# within the page. The last two are comparable only within the same origin.
DOCUMENT_ORDER = {"arrived_in": "bigint", "seq": "bigint", "item": "int"}

# The stored tables with lineage: the commit that wrote each row and its source document.
_LINEAGE_COLUMNS = {"written_in": "bigint", "origin": "string", **DOCUMENT_ORDER}
ENVELOPES_WITH_LINEAGE = ENVELOPES.widened(**_LINEAGE_COLUMNS)
RECIPIENTS_WITH_LINEAGE = RECIPIENTS.widened(**_LINEAGE_COLUMNS)

QUARANTINE = Table(
    "quarantine",
    {
        "origin": "string",
        **DOCUMENT_ORDER,
        "envelope_id": "string",
        "stage": "string",
        "reason": "string",
        "payload": "string",
    },
    key=("origin", "seq", "item"),
    part="arrived_in div 24",
)

RUN_LOG = Table(
    "run_log",
    {
        "run_at": "timestamp_ntz",
        "origin": "string",
        "found": "bigint",
        "synced": "bigint",
        "errors": "bigint",
    },
)

LISTINGS = Table(
    "listings",
    {
        "origin": "string",
        "listing_id": "bigint",
        "responses": "bigint",
        "bad_responses": "bigint",
        "pages_read": "bigint",
        "documents": "bigint",
        "declared_total": "bigint",
        "failed_offset": "int",
        "outcome": "string",
    },
    key=("origin", "listing_id"),
)

MergeGuard = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RunSummary:
    """Document counts for a run, including duplicate envelopes; found = synced + errors."""

    found: int
    synced: int
    errors: int
    failed_listings: int = 0


def documents_from_feed(feed: DataFrame) -> DataFrame:
    """Convert feed rows to the input schema of `stage_documents`."""
    return feed.select("seq", F.lit(0).alias("item"), "payload")


def documents_from_pages(listed_docs: DataFrame) -> DataFrame:
    """Convert exploded listing pages to the input schema of `stage_documents`."""
    return listed_docs.drop("listing_id").withColumnsRenamed(
        {"page_no": "seq", "pos": "item"}
    )


def is_ahead_in_origin(row: Column, document: Column) -> Column:
    """Check whether the stored row has a later position than the document in the same origin.

    Used as a merge guard for streams, whose micro-batches can arrive out of order.
    """
    row_position, document_position = (
        F.struct(x["seq"], x["item"]) for x in (row, document)
    )
    return (row["origin"] == document["origin"]) & (row_position > document_position)


def _stage_merge(
    txn: Transaction,
    table: Table,
    changes: DataFrame,
    parsed: DataFrame,
    guard: MergeGuard | None,
) -> None:
    order_by = [
        column
        for column in (*DOCUMENT_ORDER, "pos", "origin")
        if column in changes.columns
    ]
    stored = txn.read(table).select("id", *table.unique, "origin", *DOCUMENT_ORDER)
    plan = plan_merge(
        stored, changes, table.unique, order_by, guard, parsed.select("envelope_id")
    )
    txn.merge(table, plan.rows.withColumn("written_in", F.lit(txn.number)), plan.ids)


def _stage_quarantine(txn: Transaction, parsed: DataFrame, rejects: DataFrame) -> None:
    """Upsert rejects into the quarantine, and remove reprocessed documents that now pass."""
    reprocessed = txn.read(QUARANTINE).join(parsed, list(QUARANTINE.key), "semi")
    txn.merge(QUARANTINE, rejects, reprocessed.unionByName(rejects))


def _stage_log(
    txn: Transaction, summary: RunSummary, now: datetime, origin: str
) -> None:
    values = {
        name: F.lit(value)
        for name, value in (asdict(summary) | {"origin": origin}).items()
    }
    entry = single_row(txn.store.spark, run_at=time_literal(now), **values).select(
        RUN_LOG.columns
    )
    txn.replace(RUN_LOG, txn.read(RUN_LOG).union(entry).coalesce(1))


def _summarize_run(parsed: DataFrame, rejects: DataFrame) -> RunSummary:
    flags = parsed.selectExpr("false AS failed").union(rejects.selectExpr("true"))
    found, errors = flags.selectExpr("count_if(NOT failed)", "count_if(failed)").first()
    return RunSummary(found, found - errors, errors)


def stage_documents(
    txn: Transaction,
    documents: DataFrame,
    recipient_docs: DataFrame,
    now: datetime,
    origin: str,
    guard: MergeGuard | None = None,
) -> RunSummary:
    """Stage the upserts, rejects and run log entry for `(seq, item, payload)` documents in `txn`.

    The documents are parsed once into a scratch table, from which each output reads its columns.
    `guard` is true where a stored row takes precedence; without one, documents always overwrite.

    Optional input columns: a per-document `origin` and `arrived_in`, the `requested_id` that the
    document must match, and `envelope_done` if only its recipients remain to be written.
    """
    spark = txn.store.spark
    position_cols = ["origin", *DOCUMENT_ORDER]
    defaults = {"origin": origin, "arrived_in": txn.number, "envelope_done": False}
    missing = defaults.keys() - set(documents.columns)
    parsed = parse_documents(
        documents.withColumns({c: F.lit(defaults[c]) for c in sorted(missing)})
    )
    if "requested_id" in documents.columns:
        parsed = with_requested_ids(parsed)

    with scratch_folder(spark) as scratch_dir:
        parsed = write_table(parsed, "documents", f"{scratch_dir}/documents")

        def stage_envelopes() -> None:
            changes = envelope_rows(
                parsed.where("NOT envelope_done"), now, *position_cols
            )
            _stage_merge(txn, ENVELOPES_WITH_LINEAGE, changes, parsed, guard)

        def stage_audit_records(validated: DataFrame) -> RunSummary:
            rejects = materialize(reject_rows(validated, *position_cols))
            _stage_quarantine(txn, parsed, rejects)
            summary = _summarize_run(parsed, rejects)
            _stage_log(txn, summary, now, origin)
            return summary

        def stage_recipients_and_audit() -> RunSummary:
            validated = resolve_recipients(parsed, recipient_docs)
            changes = recipient_rows(validated, *position_cols)
            return run_concurrently(
                spark,
                lambda: stage_audit_records(validated),
                lambda: _stage_merge(
                    txn, RECIPIENTS_WITH_LINEAGE, changes, parsed, guard
                ),
            )[0]

        _, summary = run_concurrently(
            spark, stage_envelopes, stage_recipients_and_audit
        )
    log.info("%s: %s", origin, summary)
    return summary


def _stage_checkpoint(txn: Transaction, timestamp: datetime) -> None:
    txn.replace(
        SYNC_STATE,
        with_checkpoint(txn.read(SYNC_STATE).coalesce(1), timestamp).coalesce(1),
    )


def sync_feed(
    store: Store,
    feed: DataFrame,
    recipient_docs: DataFrame,
    now: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    approve: Callable[[RunSummary], None] | None = None,
) -> RunSummary:
    """Merge the snapshots changed since the checkpoint and advance it, even if there are none.

    `approve` is called after the rows are staged and before they are committed. If it raises,
    for example on too many errors, the run is aborted and the store is left unchanged.
    """
    txn = store.begin()
    since = get_resume_time(txn.read(SYNC_STATE), now, lookback_days)
    documents = documents_from_feed(filter_changed_since(feed, since))
    summary, _ = run_concurrently(
        store.spark,
        lambda: stage_documents(txn, documents, recipient_docs, now, FEED),
        lambda: _stage_checkpoint(txn, now),
    )
    if approve:
        approve(summary)
    txn.commit()
    return summary


def report_failed_listings(audit: DataFrame) -> int:
    """Count the failed listings in an audit, and log a warning if there are any."""
    failed = audit.where(F.col("outcome") == "failed").count()
    if failed:
        log.warning(
            "%d listings lack a page and were left out; see the listings table", failed
        )
    return failed


def filter_unmerged_responses(
    snapshot: Snapshot, responses: DataFrame, origin: str
) -> DataFrame:
    """Drop responses for already merged listings; they are duplicates or past the last page."""
    if not snapshot.holds(LISTINGS):
        return responses
    is_merged = (F.col("origin") == origin) & (F.col("outcome") != "failed")
    return responses.join(
        snapshot.read(LISTINGS).where(is_merged), "listing_id", "anti"
    )


def stage_listings(txn: Transaction, pagination: DataFrame, origin: str) -> DataFrame:
    """Upsert the outcome of each listing in a pagination trace, and return those audit records."""
    audit = materialize(audit_listings(pagination).withColumn("origin", F.lit(origin)))
    txn.merge(LISTINGS, audit)
    return audit


def sync_pages(
    store: Store,
    responses: DataFrame,
    recipient_docs: DataFrame,
    now: datetime,
    origin: str = PAGES,
) -> RunSummary:
    """Merge the documents of every complete listing that no earlier run has merged.

    A failed listing is skipped and blocks the checkpoint, so its changes are requested again;
    `LISTINGS` records the failed offset. If no listing fails, the checkpoint is set to `now`.
    """
    txn = store.begin()
    responses = filter_unmerged_responses(txn, responses, origin)
    pagination = trace_pagination(with_page_headers(responses))
    documents = documents_from_pages(extract_listed_documents(responses, pagination))

    def stage_progress() -> int:
        failed = report_failed_listings(stage_listings(txn, pagination, origin))
        if not failed:
            _stage_checkpoint(txn, now)
        return failed

    summary, failed = run_concurrently(
        store.spark,
        lambda: stage_documents(txn, documents, recipient_docs, now, origin),
        stage_progress,
    )
    txn.commit()
    return replace(summary, failed_listings=failed)


def set_checkpoint(store: Store, timestamp: datetime) -> None:
    """Set the checkpoint manually. Rewinding it makes the next run reprocess that period."""
    txn = store.begin()
    _stage_checkpoint(txn, timestamp)
    txn.commit()
