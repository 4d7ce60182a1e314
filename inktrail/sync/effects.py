"""Effects of syncs on the envelopes table: merge previews, post-run diffs and per-run metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.operators.ordered import ordered_groups, running_sum
from inktrail.schemas import ENVELOPES
from inktrail.session import materialize

# Content columns used to detect changes between two versions of an envelope.
COMPARED_COLUMNS = ENVELOPES.columns_except(
    "id", "envelope_id", "raw_json", "synced_at"
)


def _content_struct(name: str) -> Column:
    return F.struct(*COMPARED_COLUMNS).alias(name)


def preview_merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Dry-run a merge, returning the action and changed columns for each envelope in `changes`."""
    latest = materialize(
        changes.groupBy("envelope_id").agg(
            F.max("seq").alias("seq"),
            F.count("*").alias("versions"),
            F.max_by(_content_struct("new"), "seq").alias("new"),
        )
    )
    stored = stored.join(latest, "envelope_id", "semi")
    old, new = F.col("old"), F.col("new")
    is_insert = F.isnull(old)
    changed_names = (
        F.when(~is_insert & ~old[name].eqNullSafe(new[name]), name)
        for name in COMPARED_COLUMNS
    )
    nulled_count = sum(
        (F.isnotnull(old[name]) & F.isnull(new[name])).cast("int")
        for name in COMPARED_COLUMNS
    )
    action = (
        F.when(is_insert, "insert").when(old == new, "unchanged").otherwise("update")
    )
    return latest.join(
        stored.select("envelope_id", _content_struct("old")), "envelope_id", "left"
    ).select(
        "envelope_id",
        "seq",
        "versions",
        action.alias("action"),
        F.concat_ws(",", *changed_names).alias("changed_columns"),
        nulled_count.alias("nulled_columns"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
    )


def diff_written_rows(before: DataFrame, written: DataFrame) -> DataFrame:
    """Return the envelope rows a run wrote, flagging those that differ from the `before` table."""
    previous = before.select("id", _content_struct("old"))
    return written.join(previous, "id", "left").select(
        "id",
        "envelope_id",
        F.col("old.status").alias("status_before"),
        "status",
        (~F.equal_null("old", _content_struct("new"))).alias("changed"),
        "synced_at",
    )


def rebuild_run_log(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconstruct the counts of each past run (each distinct `fetched_at`) without replaying it.

    An envelope counts as an insert in the first run that accepts it, unless it is already in
    `stored`. It counts as an update in every other run that accepts it.
    """
    accepted_id = F.when(~F.col("stage").eqNullSafe("envelope"), F.col("envelope_id"))
    writes = materialize(
        validated.groupBy(
            F.col("fetched_at").alias("run_at"), accepted_id.alias("envelope_id")
        ).agg(F.count("*").alias("found"), F.count("stage").alias("errors"))
    )
    insert_counts = (
        writes.where(F.isnotnull("envelope_id"))
        .groupBy("envelope_id")
        .agg(F.min("run_at").alias("run_at"))
        .join(stored, "envelope_id", "anti")
        .groupBy("run_at")
        .agg(F.count("*").alias("inserted"))
    )
    run_counts = (
        writes.groupBy("run_at")
        .agg(
            F.sum("found").alias("found"),
            F.sum("errors").alias("errors"),
            F.count("envelope_id").alias("written"),
        )
        .join(insert_counts, "run_at", "left")
        .fillna({"inserted": 0})
    )
    inserted = F.col("inserted")
    ordered_runs = ordered_groups(run_counts, [], ["run_at"]).scan(
        growth=running_sum(inserted)
    )
    return ordered_runs.rows.select(
        "run_at",
        "found",
        (F.col("found") - F.col("errors")).alias("synced"),
        "errors",
        inserted,
        (F.col("written") - inserted).alias("updated"),
        (stored.agg(F.count("*")).scalar() + F.col("growth")).alias("envelope_rows"),
    )


def summarize_batch(validated: DataFrame) -> DataFrame:
    """Return one row with the document, error, envelope and lookup counts a sync would produce."""
    stage = F.col("stage")
    accepted_id = F.when(~stage.eqNullSafe("envelope"), F.col("envelope_id")).alias(
        "accepted_id"
    )
    counts = {
        "found": F.count("*"),
        "synced": F.count_if(F.isnull(stage)),
        "errors": F.count(stage),
        "envelope_errors": F.count_if(stage == "envelope"),
        "recipient_errors": F.count_if(stage == "recipients"),
    }
    per_envelope = validated.groupBy(accepted_id).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.bool_or(F.col("source") != "embedded").alias("is_looked_up"),
    )
    return per_envelope.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
        F.count("accepted_id").alias("envelopes"),
        F.count_if("is_looked_up").alias("lookups"),
    )
