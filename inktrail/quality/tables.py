"""Data quality audits of the stored tables, covering rules that the sync does not enforce."""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.status import KNOWN_STATUSES, PENDING_STATUSES, has_status
from inktrail.operators.documents import RECIPIENT_KINDS, extract_recipients
from inktrail.operators.joins import join_null_safe
from inktrail.operators.parsing import parse_json
from inktrail.session import materialize


@dataclass(frozen=True)
class Constraints:
    """SQL uniqueness, maximum length and NOT NULL constraints for one table."""

    unique: tuple[str, ...]
    max_lengths: dict[str, int]
    required: tuple[str, ...] = ()


# Keys and maximum string lengths (in code points) of the published tables.
CONSTRAINTS = {
    "envelopes": Constraints(
        required=("envelope_id",),
        unique=("envelope_id",),
        max_lengths={
            "envelope_id": 100,
            "status": 50,
            "subject": 500,
            "sender_name": 200,
            "sender_email": 200,
        },
    ),
    "recipients": Constraints(
        unique=("envelope_id", "recipient_id"),
        max_lengths={
            "envelope_id": 100,
            "recipient_id": 50,
            "name": 200,
            "email": 200,
            "role_name": 200,
            "status": 50,
        },
    ),
    "sync_state": Constraints(unique=("key",), max_lengths={"key": 100, "value": 500}),
}


def _constraint_result(
    column: str, rule: str, violations: Column, max_length: Column | None = None
) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.count("*").alias("rows_checked"),
        violations.alias("violations"),
        F.lit(max_length).cast("int").alias("longest"),
    )


def _audit_table(name: str, table: DataFrame, constraints: Constraints) -> DataFrame:
    keys = table.select(*constraints.unique).dropna()
    duplicate_count = keys.agg(
        F.count("*") - F.count_distinct(*constraints.unique)
    ).scalar()
    results = [
        _constraint_result(",".join(constraints.unique), "unique", duplicate_count)
    ]
    for column in constraints.required:
        results.append(
            _constraint_result(column, "required", F.count_if(F.isnull(column)))
        )
    for column, limit in constraints.max_lengths.items():
        length = F.length(column)
        results.append(
            _constraint_result(
                column, "max_length", F.count_if(length > limit), F.max(length)
            )
        )
    return table.agg(F.array(*results).alias("findings")).select(
        F.lit(name).alias("table_name"), F.inline("findings")
    )


def audit_constraints(**tables: DataFrame) -> DataFrame:
    """Return one row per `CONSTRAINTS` rule for the named tables, including rules that pass."""
    audits = (
        _audit_table(name, table, CONSTRAINTS[name]) for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, audits)


def audit_consistency(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return one row per envelope ID and inconsistency in its status, timestamps or recipients."""
    recipient_stats = recipients.groupBy("envelope_id").agg(
        F.count("*").alias("people"),
        F.bool_or(has_status("created", *PENDING_STATUSES)).alias("waiting"),
    )
    is_stored = F.isnotnull("id")
    timestamp_cols = map(
        F.col, ("created_at", "sent_at", "delivered_at", "completed_at")
    )
    checks = {
        "orphan_recipients": ~is_stored,
        "no_recipients": F.isnotnull("sent_at") & F.isnull("people"),
        "completed_but_waiting": has_status("completed") & F.col("waiting"),
        "missing_end_time": (has_status("completed") & F.isnull("completed_at"))
        | (has_status("voided") & F.isnull("voided_at")),
        "times_out_of_order": reduce(
            or_, (later < earlier for earlier, later in combinations(timestamp_cols, 2))
        ),
        "unknown_status": is_stored & ~has_status(*KNOWN_STATUSES),
    }
    issues = F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    return (
        envelopes.join(recipient_stats, "envelope_id", "full")
        .select(
            "envelope_id",
            F.explode(issues).alias("issue"),
            F.coalesce("people", F.lit(0)).alias("recipient_count"),
        )
        .where(F.isnotnull("issue"))
        .distinct()
    )


def find_removed_recipients(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return stored recipients that no longer appear in their envelope's raw JSON.

    These rows remain because the sync never deletes. Envelopes whose recipients came from a
    lookup have no embedded list and are skipped.
    """
    parsed, document = parse_json(envelopes, "raw_json")
    embedded = document["recipients"]
    ids = F.array_compact(extract_recipients(embedded, ["recipientId"]))["recipientId"]
    ids_by_envelope = materialize(
        parsed.where(embedded.has_members()).select("envelope_id", ids.alias("ids"))
    )
    current_keys = ids_by_envelope.select(
        "envelope_id", F.explode("ids").alias("recipient_id")
    )
    current_counts = ids_by_envelope.select(
        "envelope_id", F.size("ids").alias("current_recipients")
    )
    return (
        join_null_safe(
            recipients, current_keys, ["envelope_id", "recipient_id"], "anti"
        )
        .join(current_counts, "envelope_id")
        .select(
            "id", "envelope_id", "recipient_id", "email", "status", "current_recipients"
        )
    )


def find_unstored_recipients(envelopes: DataFrame) -> DataFrame:
    """Return recipients listed in the raw JSON under a kind that the sync does not store.

    Editors and in-person signers can block an envelope without appearing in any report.
    """
    parsed, document = parse_json(envelopes, "raw_json")
    recipient_schema = "struct<recipientId:string,email:string,status:string>"
    recipients_by_kind = document["recipients"].cast(
        f"map<string,array<{recipient_schema}>>"
    )
    return (
        parsed.select(
            "envelope_id", F.explode(recipients_by_kind).alias("kind", "people")
        )
        .where(~F.col("kind").isin(*RECIPIENT_KINDS))
        .select("envelope_id", "kind", F.inline(F.array_compact("people")))
        .withColumnRenamed("recipientId", "recipient_id")
    )
