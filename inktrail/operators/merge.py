"""Upserts by natural key, with stable surrogate ids.

The latest change for a key replaces the whole row, including nulls. Rows are never deleted. Key
matching is null-safe. If target rows share a key, only the one with the lowest id is updated.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.operators.ordered import ordered_groups, row_number
from inktrail.session import materialize

# Maximum number of ids to broadcast. Each takes about 50 bytes, including its ordering columns.
MAX_BROADCAST_IDS = 2_000_000


class MergePlan(NamedTuple):
    """The `rows` a merge inserts or updates, and their `ids` alone, which are cheaper to read."""

    rows: DataFrame
    ids: DataFrame


def get_latest_records(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key. Partial aggregation reduces hot keys before the shuffle."""
    values = F.struct(*(column for column in changes.columns if column not in keys))
    latest = F.max_by(values, F.struct(*order)).alias("_last")
    return changes.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def plan_merge(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    skip_update: Callable[[Column, Column], Column] | None = None,
    changed_keys: DataFrame | None = None,
) -> MergePlan:
    """Determine which `changes` to upsert into `target`, and assign each an `id`.

    Existing keys keep their ids. New keys get sequential ids after the current maximum, ordered
    by their first change, so merging a batch at once or in consecutive chunks gives the same ids.
    Planning uses only the key and ordering columns; the others are joined at the end. `order`
    must uniquely identify each row of `changes`, which is read several times.

    `skip_update` takes a `target` row and the `order` values of its key's latest change, and
    returns whether to leave the row unchanged. `changed_keys` optionally supplies a subset of the
    key columns for all changes, from a source that is faster to read.
    """
    sort_key = F.struct(*order)
    existing_row = F.col("held")
    changed_keys = (
        changes.select(keys[0]) if changed_keys is None else changed_keys
    ).distinct()
    conditions = [
        F.col(f"stored.{key}").eqNullSafe(F.col(f"among.{key}"))
        for key in changed_keys.columns
    ]
    candidates = target.alias("stored").join(
        changed_keys.alias("among"), conditions, "semi"
    )
    value_cols = [
        column
        for column in target.columns
        if skip_update and column not in ("id", *keys)
    ]
    combined = changes.select(*keys, sort_key.alias("position")).unionByName(
        candidates.select(*keys, F.struct("id", *value_cols).alias("held")),
        allowMissingColumns=True,
    )
    matched = combined.groupBy(*keys).agg(
        F.min(existing_row).alias("held"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    is_skipped = (
        skip_update(existing_row, F.col("last")).eqNullSafe(True)
        if skip_update
        else F.lit(False)
    )
    upserts = materialize(
        matched.where(F.isnotnull("last") & ~is_skipped).select(
            "held.id", "first", "last"
        )
    )

    all_ids = upserts.selectExpr("id", "true AS wins").union(
        target.selectExpr("id", "false")
    )
    max_id, upsert_count, insert_count = all_ids.selectExpr(
        "coalesce(max(id), 0)", "count_if(wins)", "count_if(wins AND id IS NULL)"
    ).first()
    new_rows = ordered_groups(
        upserts.where(F.isnull("id")), [], ["first"], row_count=insert_count
    )
    inserts = new_rows.scan(place=row_number()).rows.selectExpr(
        f"{max_id}L + place AS id", "last.*"
    )
    updates = upserts.where(F.isnotnull("id")).select("id", "last.*")
    id_mapping = updates.union(inserts)
    ids = updates.select("id").union(
        target.sparkSession.range(max_id + 1, max_id + insert_count + 1)
    )
    if upsert_count <= MAX_BROADCAST_IDS:
        id_mapping = F.broadcast(id_mapping)
        ids = F.broadcast(ids)
    return MergePlan(
        changes.join(id_mapping, list(order)).select("id", *changes.columns), ids
    )


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full merged table. Columns found only in `changes` are null in unchanged rows."""
    plan = plan_merge(target, changes, keys, order)
    unchanged = target.join(plan.ids, "id", "anti")
    return unchanged.unionByName(plan.rows, allowMissingColumns=True)
