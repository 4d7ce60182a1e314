"""Extract changes from the signing service, running the requests on the executors.

The caller handles authentication and transport by supplying plain functions. Responses are
landed as files before anything reads them, because Spark may run a task twice and the service
may return a different response the second time.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.documents import parse_documents
from inktrail.schemas import ENVELOPE_DOCS, LISTING_PAGES, RECIPIENT_DOCS
from inktrail.sources.feed import ANY_STATUS
from inktrail.sources.pages import (
    PAGE_SIZE,
    audit_listings,
    extract_listed_documents,
    with_page_headers,
    page_number,
    trace_pagination,
)
from inktrail.sources.store import Snapshot, Store, Transaction

LANDED_PAGES = replace(LISTING_PAGES, has_large_rows=True)

# Landed responses include the error message of a failed request.
LANDED_RECIPIENTS = RECIPIENT_DOCS.widened(error="string")
LANDED_ENVELOPES = ENVELOPE_DOCS.widened(error="string")

# Workers flush buffered responses at this many characters. No response is split or truncated.
_BATCH_CHARS = 1_000_000
_RESPONSE_FIELDS = {
    "body": pa.string(),
    "error": pa.string(),
    "fetched_at": pa.timestamp("us"),
}


class ExtractionError(RuntimeError):
    """A required page could not be fetched. Nothing from the extraction is committed."""


@dataclass(frozen=True)
class Service:
    """Client configuration for the service. The functions return JSON text and raise on failure.

    `list_page(from_date, status, start_position)` returns one page of changed envelopes and
    `get_recipients(envelope_id)` one recipients document. `get_envelope(envelope_id)` returns one
    envelope document and is required only to fetch by id. At most `connections` requests run
    concurrently, and each is tried up to `attempts` times.
    """

    list_page: Callable[[str, str, int], str]
    get_recipients: Callable[[str], str]
    get_envelope: Callable[[str], str] | None = None
    connections: int = 8
    attempts: int = 2
    retry_pause_seconds: float = 1.0

    def request_each(self, keys: DataFrame, fetch: Callable[..., str]) -> DataFrame:
        """Call `fetch` for each value of a one-column DataFrame. Write the result before use.

        Adds `body`, `error` (one of the two is null) and `fetched_at`.
        """
        max_attempts = self.attempts
        backoff_seconds = self.retry_pause_seconds
        ((key, key_type),) = keys.dtypes

        def fetch_with_retries(value):
            for attempt in range(max_attempts):
                time.sleep(attempt * backoff_seconds)
                try:
                    return fetch(value), None
                except Exception as error:
                    last_error = repr(error)
            return None, last_error

        def fetch_batches(batches):
            for batch in batches:
                arrow_schema = pa.schema({key: batch[key].type} | _RESPONSE_FIELDS)
                rows, buffered_chars = [], 0
                for value in batch[key].to_pylist():
                    body, error = fetch_with_retries(value)
                    now = datetime.now(timezone.utc).replace(tzinfo=None)
                    rows.append(
                        {key: value, "body": body, "error": error, "fetched_at": now}
                    )
                    buffered_chars += len(body or error or "")
                    if buffered_chars >= _BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_chars = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        schema = (
            f"{key} {key_type}, body string, error string, fetched_at timestamp_ntz"
        )
        return keys.repartition(self.connections).mapInArrow(fetch_batches, schema)


def format_from_date(since: datetime) -> str:
    """Format `since` for the service: ISO 8601 in whole seconds, with a UTC suffix."""
    return f"{since.isoformat(timespec='seconds')}Z"


def _land_listing(
    txn: Transaction, service: Service, from_date: str, status: str
) -> DataFrame:
    """Land all pages of one listing and return its documents.

    The first page declares the total, and the remaining pages are fetched in parallel. If the
    last one declares a larger total, the listing has grown and another batch is fetched.
    """
    listing_id = txn.version
    list_page = service.list_page
    offset = F.col("start_position")
    page_columns = {
        "listing_id": F.lit(listing_id),
        "page_no": page_number(F.lit(listing_id), offset),
        "http_status": F.when(F.isnull("error"), 200),
        "body": F.coalesce("body", "error"),
    }
    batch, write = range(0, 1, PAGE_SIZE), txn.replace
    while True:
        offsets = txn.store.spark.range(batch.start, batch.stop, batch.step).toDF(
            "start_position"
        )
        responses = service.request_each(
            offsets, lambda start: list_page(from_date, status, start)
        )
        write(LANDED_PAGES, responses.withColumns(page_columns))
        landed = txn.read(LISTING_PAGES)
        pagination = trace_pagination(with_page_headers(landed))
        missing_offset = audit_listings(pagination).first()["failed_offset"]
        if missing_offset is None:
            return extract_listed_documents(landed, pagination)
        if missing_offset in batch:
            body = landed.where(offset == missing_offset).first()["body"]
            raise ExtractionError(
                f"no good page at offset {missing_offset}: {body!r:.200}"
            )
        total = pagination.where(F.col("offset") == batch[-1]).first()["page"]["total"]
        batch = range(missing_offset, total, PAGE_SIZE)
        write = txn.append


def _land_recipients(txn: Transaction, service: Service, documents: DataFrame) -> None:
    """Fetch missing recipients once per envelope. A failed request is stored as null."""
    lookup_ids = (
        parse_documents(documents)
        .where("needs_lookup")
        .select("envelope_id")
        .distinct()
    )
    responses = service.request_each(lookup_ids, service.get_recipients)
    txn.replace(LANDED_RECIPIENTS, responses.withColumnRenamed("body", "recipients"))


def extract_changes(
    landing_store: Store, service: Service, since: datetime, status: str = ANY_STATUS
) -> Snapshot:
    """Land the pages of changes from `since` onward, along with any missing recipients.

    The returned snapshot holds this extraction's `LISTING_PAGES` and `RECIPIENT_DOCS`, ready for
    `sync_pages`. A failed page fails the run; a failed recipients request affects only that
    envelope's recipients.
    """
    txn = landing_store.begin()
    _land_recipients(
        txn, service, _land_listing(txn, service, format_from_date(since), status)
    )
    return txn.commit()


def extract_envelopes(
    landing_store: Store, service: Service, ids: DataFrame
) -> Snapshot:
    """Land the document of each distinct `envelope_id` as `ENVELOPE_DOCS`, with `RECIPIENT_DOCS`.

    A failed request is stored with a null payload.
    """
    if service.get_envelope is None:
        raise ValueError("the service has no get_envelope function")
    txn = landing_store.begin()
    responses = service.request_each(ids, service.get_envelope)
    txn.replace(LANDED_ENVELOPES, responses.withColumnRenamed("body", "payload"))
    _land_recipients(txn, service, txn.read(ENVELOPE_DOCS).select("payload"))
    return txn.commit()
