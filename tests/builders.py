"""Test data builders. All names, addresses and documents are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inktrail.schemas import (
    ENVELOPE_FEED,
    ENVELOPES,
    LISTING_PAGES,
    RECIPIENT_DOCS,
    RECIPIENTS,
)

NOW = datetime(2025, 7, 1)
YESTERDAY = NOW - timedelta(days=1)


def _make_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, ddl, rows):
    """Build a DataFrame from tuples or dictionaries. Columns that a row omits are null."""
    return spark.createDataFrame(_make_arrow_table(ddl, rows), ddl)


def write_parquet_file(path, table, rows):
    """Write rows to a single Parquet file with the schema of `table`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table.ddl, rows), path)


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def to_json_text(value):
    """Serialize to JSON. Strings and None pass through, so tests can supply malformed JSON."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def document(envelope_id, status="sent", signers=("1",), **fields):
    """Build an envelope document. A signer given as a plain id inherits the envelope's status."""
    entries = [
        {"recipientId": s, "status": status} if isinstance(s, str) else s
        for s in signers
    ]
    return {
        "envelopeId": envelope_id,
        "status": status,
        "recipients": {"signers": entries},
        **fields,
    }


def delivery(seq, payload, changed_at=YESTERDAY, fetched_at=NOW):
    """Build one feed row."""
    return seq, changed_at, fetched_at, to_json_text(payload)


def make_feed(spark, *payloads):
    """Build a feed with the payloads in order, starting at seq 1."""
    rows = [delivery(seq, payload) for seq, payload in enumerate(payloads, 1)]
    return make_df(spark, ENVELOPE_FEED.ddl, rows)


def make_recipient_docs(spark, **documents):
    """Build a DataFrame of recipient documents keyed by envelope id."""
    rows = [
        (envelope_id, to_json_text(value)) for envelope_id, value in documents.items()
    ]
    return make_df(spark, RECIPIENT_DOCS.ddl, rows)


def page(total, *documents):
    """Build the body of a successful listing response."""
    return {"totalSetSize": str(total), "envelopes": list(documents)}


def response(page_no, listing_id, offset, body, http_status=200):
    """Build one row of the listing pages table."""
    return page_no, listing_id, offset, NOW, http_status, to_json_text(body)


def make_pages(spark, *responses):
    return make_df(spark, LISTING_PAGES.ddl, responses)


def make_envelopes(spark, rows):
    """Build stored envelopes. By default, ids start at 1 and envelope ids are e1, e2 and so on."""
    records = [
        {"id": n, "envelope_id": f"e{n}", **row} for n, row in enumerate(rows, 1)
    ]
    return make_df(spark, ENVELOPES.ddl, records)


def make_recipients(spark, rows):
    """Build stored recipients. By default, ids start at 1 and the envelope id is e1."""
    records = [
        {"id": n, "envelope_id": "e1", "recipient_id": str(n), **row}
        for n, row in enumerate(rows, 1)
    ]
    return make_df(spark, RECIPIENTS.ddl, records)
