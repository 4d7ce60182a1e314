"""Explicit schemas for the source and stored tables. Schemas are never inferred."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table's name and typed columns.

    The store merges rows on `key` and partitions them by the SQL expression `part`, which yields
    a number or a month. `unique` is the natural key of a table whose `id` is a surrogate key.
    If `has_large_rows` is set, the table is stored so that scans load only a few rows at a time.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    part: str | None = None
    unique: tuple[str, ...] = ()
    has_large_rows: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    def columns_except(self, *excluded: str) -> list[str]:
        return [column for column in self.types if column not in excluded]

    def widened(self, **types: str) -> "Table":
        """Return a copy of this table definition with additional columns."""
        return replace(self, types=self.types | types)

    def named(self, name: str) -> "Table":
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


def month_partition_expr(column: str) -> str:
    """Return the SQL expression that partitions a table by the month of a timestamp column."""
    return f"left(CAST({column} AS STRING), 7)"


# IDs increase over time and most updates are to recent envelopes, so a run touches few partitions.
ID_RANGE_PARTITION_EXPR = "id div 4000000"

LISTING_PAGES = Table(
    "listing_pages",
    {
        "page_no": "bigint",
        "listing_id": "bigint",
        "start_position": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

ENVELOPE_FEED = Table(
    "envelope_feed",
    {
        "seq": "bigint",
        "changed_at": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)

RECIPIENT_DOCS = Table(
    "recipient_docs", {"envelope_id": "string", "recipients": "string"}
)

ENVELOPE_DOCS = Table("envelope_docs", {"envelope_id": "string", "payload": "string"})

LOOKUP_REQUESTS = Table(
    "lookup_requests", {"envelope_id": "string", "requested_at": "timestamp_ntz"}
)

ENVELOPES = Table(
    "envelopes",
    {
        "id": "bigint",
        "envelope_id": "string",
        "status": "string",
        "subject": "string",
        "sender_name": "string",
        "sender_email": "string",
        "created_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
        "voided_at": "timestamp_ntz",
        "void_reason": "string",
        "hours_to_sign": "double",
        "raw_json": "string",
        "synced_at": "timestamp_ntz",
    },
    key=("id",),
    part=ID_RANGE_PARTITION_EXPR,
    unique=("envelope_id",),
)

RECIPIENTS = Table(
    "recipients",
    {
        "id": "bigint",
        "envelope_id": "string",
        "recipient_id": "string",
        "name": "string",
        "email": "string",
        "role_name": "string",
        "status": "string",
        "routing_order": "int",
        "sent_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
        "signed_at": "timestamp_ntz",
        "declined_at": "timestamp_ntz",
        "decline_reason": "string",
        "hours_to_sign": "double",
    },
    key=("id",),
    part=ID_RANGE_PARTITION_EXPR,
    unique=("envelope_id", "recipient_id"),
)

SYNC_STATE = Table(
    "sync_state",
    {"id": "bigint", "key": "string", "value": "string"},
    key=("id",),
    unique=("key",),
)

# The three tables maintained by a sync, in publish order.
SYNCED_TABLES = (ENVELOPES, RECIPIENTS, SYNC_STATE)
