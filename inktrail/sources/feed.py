"""Queries over the change feed: incremental changes and lookups by envelope id."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.timestamps import time_literal
from inktrail.operators.documents import RECIPIENT_KINDS
from inktrail.operators.merge import get_latest_records
from inktrail.operators.parsing import parse_json
from inktrail.session import materialize

ANY_STATUS = "any"

_RECIPIENT_TYPE_COLUMNS = ("signers", "carbon_copies", "certified_deliveries", "agents")


def with_id_and_status(df: DataFrame) -> DataFrame:
    """Add the `envelope_id` and `status` parsed from each `payload`, without validation."""
    parsed, document = parse_json(df, "payload")
    return parsed.select(
        *df.columns,
        document["envelopeId"].text().alias("envelope_id"),
        document["status"].text().alias("status"),
    )


def filter_changed_since(feed: DataFrame, since: datetime) -> DataFrame:
    """Return the snapshots changed at or after `since`, which is truncated to whole seconds.

    Rows with a null `changed_at` are kept: applying a snapshot is idempotent, while dropping one
    loses data. The filter is a plain comparison, so it is pushed down to the scan.
    """
    lower_bound = time_literal(since.replace(microsecond=0))
    return feed.where(F.isnull("changed_at") | (F.col("changed_at") >= lower_bound))


def changes_since(feed: DataFrame, since: datetime, *statuses: str) -> DataFrame:
    """Return the changes matching each status (default `ANY_STATUS`) in one scan of the feed."""
    status_filters = F.explode(F.lit(list(statuses or [ANY_STATUS])))
    status_filter = F.col("status_filter")
    return (
        with_id_and_status(filter_changed_since(feed, since))
        .select(
            status_filters.alias("status_filter"),
            "seq",
            "changed_at",
            "envelope_id",
            "status",
        )
        .where((status_filter == ANY_STATUS) | (status_filter == F.col("status")))
    )


def look_up_envelopes(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the last delivered document for each requested id; `found` is false for unknown ids.

    Checkpointing the ids lets adaptive query execution split the skewed join caused by a
    repeatedly delivered envelope.
    """
    requested_ids = materialize(
        requests.where(F.isnotnull("envelope_id"))
        .groupBy("envelope_id")
        .agg(F.count("*").alias("requests"))
    )
    documents = with_id_and_status(feed.select("seq", "changed_at", "payload"))
    matched = documents.join(requested_ids, "envelope_id", "semi")
    latest = get_latest_records(matched, ["envelope_id"], ["seq"])
    return requested_ids.join(latest, "envelope_id", "left").select(
        "envelope_id",
        "requests",
        F.isnotnull("seq").alias("found"),
        "seq",
        "changed_at",
        "status",
        "payload",
    )


def look_up_recipients(requests: DataFrame, recipient_docs: DataFrame) -> DataFrame:
    """Return each requested id's recipients document and outcome: found, failed or unknown."""
    requested_ids = (
        requests.select("envelope_id").where(F.isnotnull("envelope_id")).distinct()
    )
    matched = recipient_docs.join(requested_ids, "envelope_id", "semi")
    flagged = matched.withColumn("is_known", F.lit(True))
    parsed, document = parse_json(
        requested_ids.join(flagged, "envelope_id", "left"), "recipients"
    )
    found = document.is_object()
    outcome = (
        F.when(found, "found").when(F.col("is_known"), "failed").otherwise("unknown")
    )
    recipient_counts = (
        F.when(found, F.coalesce(document[kind].length(), F.lit(0))).alias(column)
        for column, kind in zip(_RECIPIENT_TYPE_COLUMNS, RECIPIENT_KINDS)
    )
    return parsed.select(
        "envelope_id",
        outcome.alias("outcome"),
        *recipient_counts,
        F.when(found, F.col("recipients")).alias("recipients"),
    )
