"""Input and output helpers shared by several plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.operators import documents
from inktrail.schemas import ENVELOPE_FEED, ENVELOPES, RECIPIENT_DOCS, RECIPIENTS
from inktrail.session import new_scratch_path
from inktrail.sources.inputs import bootstrap_store, read_table
from inktrail.sources.store import Snapshot, Store


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed rows that pass envelope validation, with typed columns."""
    return documents.accepted_envelopes(read_table(spark, data_dir, ENVELOPE_FEED))


def read_verdicts(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    """Return the validation result for every feed row, along with `passthrough_cols`."""
    deliveries = read_table(spark, data_dir, ENVELOPE_FEED)
    return documents.validate_documents(
        deliveries, read_table(spark, data_dir, RECIPIENT_DOCS), *passthrough_cols
    )


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded from the stored tables in `data_dir`, without copying them."""
    store = Store(spark, new_scratch_path(spark, "store"))
    bootstrap_store(store, data_dir)
    return store


def with_recipient_counts(
    envelopes: DataFrame, recipients: DataFrame, **extra_counts: Column
) -> DataFrame:
    """Add `recipient_count` and any `extra_counts` to the envelopes, and drop their raw JSON."""
    count_exprs = {"recipient_count": F.count("*"), **extra_counts}
    recipient_counts = recipients.groupBy("envelope_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    projected = envelopes.drop("raw_json")
    joined = projected.join(recipient_counts, "envelope_id", "left")
    return joined.fillna(0, list(count_exprs)).select(*projected.columns, *count_exprs)


def read_committed_envelopes(snapshot: Snapshot, **extra_counts: Column) -> DataFrame:
    """Read the envelopes from a store snapshot and apply `with_recipient_counts`."""
    return with_recipient_counts(
        snapshot.read(ENVELOPES), snapshot.read(RECIPIENTS), **extra_counts
    )
