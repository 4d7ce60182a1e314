"""Skew-resistant window functions over groups of any size.

A standard window sorts a whole group in one task, and one mailbox or one looping envelope can
account for a third of a table. Here such a group is range-partitioned into evenly sized slices.
The window runs within each slice, and the result is combined with a carry: the contribution of
the group's other slices. Only split groups have carries, one row per slice, so they are safe to
broadcast. If no group is oversized, this reduces to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from inktrail.operators.joins import join_null_safe
from inktrail.operators.skew import find_slice_boundaries
from inktrail.session import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into per-slice and cross-slice steps."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def _running_scan(agg_func: Callable, value: Column, combine: Callable) -> Scan:
    start = Window.unboundedPreceding
    return Scan(
        lambda window: agg_func(value).over(window.rowsBetween(start, 0)),
        lambda order: agg_func(value),
        lambda summary, window: agg_func(summary).over(window.rowsBetween(start, -1)),
        combine,
    )


def _group_scan(agg_func: Callable, value: Column) -> Scan:
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        lambda window: agg_func(value).over(window.rowsBetween(*full_frame)),
        lambda order: agg_func(value),
        lambda summary, window: agg_func(summary).over(window.rowsBetween(*full_frame)),
        lambda own, carried: F.coalesce(carried, own),
    )


def _offset_scan(
    offset_func: Callable, boundary_agg: Callable, columns: Sequence[str]
) -> Scan:
    row = F.struct(*columns)
    return Scan(
        lambda window: offset_func(row).over(window),
        lambda order: boundary_agg(row, order),
        lambda summary, window: offset_func(summary).over(window),
        F.coalesce,
    )


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum of a non-null `value`, including the current row."""
    return _running_scan(F.sum, value, _add_carry)


def running_max(value: Column) -> Scan:
    """Return a scan for the maximum non-null `value` up to and including the current row."""
    return _running_scan(F.max, value, F.greatest)


def row_number() -> Scan:
    """Return a scan for the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> Scan:
    """Return a scan for the sum of `value` over the whole group."""
    return _group_scan(F.sum, value)


def group_max(value: Column) -> Scan:
    """Return a scan for the maximum of `value` over the whole group."""
    return _group_scan(F.max, value)


def previous_row(*columns: str) -> Scan:
    """Return a lag scan over a struct of `columns`; null for the group's first row."""
    return _offset_scan(F.lag, F.max_by, columns)


def next_row(*columns: str) -> Scan:
    """Return a lead scan over a struct of `columns`; null for the group's last row."""
    return _offset_scan(F.lead, F.min_by, columns)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned into slices for scanning. Created by `ordered_groups`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    borders: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows for subsequent scans without recomputing the slices."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan."""
        window = Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: scan.within_slice(window) for name, scan in scans.items()}
        )
        if self.borders is not None:
            carries = F.broadcast(self._carries(scans))
            combined = {
                name: scan.combine(F.col(name), F.col("_carry")[name])
                for name, scan in scans.items()
            }
            df = join_null_safe(df, carries, [_SLICE_COLUMN, *self.keys], "left")
            df = df.withColumns(combined).drop("_carry")
        return replace(self, sliced=df)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute one carry row per slice of each split group."""
        split_groups = self.sliced
        order = F.struct(*self.order)
        if self.keys:
            split_keys = F.broadcast(self.borders.select(*self.keys))
            split_groups = join_null_safe(split_groups, split_keys, self.keys, "semi")
        summaries = split_groups.groupBy(_SLICE_COLUMN, *self.keys).agg(
            *(scan.summarize_slice(order).alias(name) for name, scan in scans.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_cols = (
            scan.across_slices(F.col(name), window).alias(name)
            for name, scan in scans.items()
        )
        return summaries.select(
            _SLICE_COLUMN, *self.keys, F.struct(*carry_cols).alias("_carry")
        )


def _assign_slice_ids(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Set each row's slice ID to the number of preceding boundaries, using binary search."""
    sort_key = F.struct(*boundaries.columns)
    slice_id = F.col(_SLICE_COLUMN)
    sorted_boundaries = boundaries.agg(F.sort_array(F.collect_list(sort_key))).scalar()
    for bit in reversed(range(boundaries.count().bit_length())):
        is_past_boundary = F.get(sorted_boundaries, slice_id + (2**bit - 1)) < sort_key
        df = df.withColumn(
            _SLICE_COLUMN, slice_id + F.when(is_past_boundary, 2**bit).otherwise(0)
        )
    return df


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> OrderedGroups:
    """Prepare `df` for scans grouped by `keys` (empty for a global order), ascending by `order`.

    `order` must be unique within a group, because tied rows cannot be split across slices.
    The boundaries, carries and window each read `df`, so it is checkpointed and counted here,
    unless the caller has already done so and passes `row_count`.
    """
    if row_count is None:
        df = materialize(df)
        row_count = df.count()
    df = df.withColumn(_SLICE_COLUMN, F.lit(0))
    boundaries = find_slice_boundaries(df, row_count, keys, order)
    if boundaries is not None:
        return OrderedGroups(_assign_slice_ids(df, boundaries), keys, order, boundaries)
    # An unsplit global group fits in one task, so coalesce it to avoid a shuffle.
    return OrderedGroups(df if keys else df.coalesce(1), keys, order, None)
