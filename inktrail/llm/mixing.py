"""Data source mixing with target weights that vary over the course of training.

A source's *demand* at a training position is the integral of its mixture share up to that point.
Its documents form a seeded random queue that repeats every epoch. A document is sampled at the
position where demand reaches its midpoint in the queue, and training reads in position order.
If the next document would exceed the source's target, the best fit for the remaining gap is used.
If no single document fits closely enough, those that fit within the gap move up the queue.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.columns import named, nest, text_or_empty, unnest, word_count
from inktrail.llm.staging import stage, with_exclusive_prefix_sums
from inktrail.operators.joins import join_null_safe

# Rows with the same key are sampled together.
_DOC_KEY_COLUMNS = ["doc_id", "source", "size"]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much of each source is sampled during training, and when.

    `schedules` has a `source` and its `weights`, one per knot. `knots` are training positions
    increasing from 0 to 1, and shares are linearly interpolated between them. Training reads
    `volume` times the corpus size, with each source capped at `max_epochs` epochs. A source's
    queue is reordered only if the relative error from its target would exceed `tolerance`.
    """

    schedules: DataFrame
    knots: Sequence[float] = (0.0, 1.0)
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    tolerance: float = 0.01

    def __post_init__(self):
        if (self.knots[0], self.knots[-1]) != (0, 1) or min(self.spans) <= 0:
            raise ValueError("knots must rise from 0 to 1")
        if self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "volume must not be negative, and max_epochs must be at least 1"
            )

    @property
    def spans(self) -> list[float]:
        return [float(end - start) for start, end in pairwise(self.knots)]


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order and identical across runs."""
    return F.sum(value.cast("decimal(38, 22)")).cast("double")


def _doc_key_exprs(size: Column | None) -> dict[str, Column]:
    size = word_count(text_or_empty()) if size is None else F.greatest(size, F.lit(0))
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "size": size.cast("bigint"),
    }


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Build a compact table of `doc_id`, `source`, `size` and `copies` in one pass over the texts.

    `size` defaults to the word count; null is treated as 0. Rows with the same id, source and
    size, including nulls, are collapsed into one with a `copies` count. Other columns are ignored.
    """
    doc_keys = docs.select(*named(**_doc_key_exprs(size)))
    return stage(
        doc_keys.groupBy(*_DOC_KEY_COLUMNS).agg(F.count("*").alias("copies")), "sizes"
    )


def drifting_schedules(weights: DataFrame) -> DataFrame:
    """Build two-knot schedules that start as uniformly as possible and average to `weight`."""
    weight = F.col("weight").cast("double")
    mean, minimum = (
        value or 0.0 for value in weights.agg(F.avg(weight), F.min(weight)).first()
    )
    offset = (mean - weight) * (
        1.0 if mean <= 2 * minimum else minimum / (mean - minimum)
    )
    return weights.select(
        "source", F.array(weight + offset, weight - offset).alias("weights")
    )


def _integrate_schedules(sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each source's `source_size`, per-knot `shares` and their running integrals `areas`."""
    knots = range(len(curriculum.knots))
    source_sizes = sizes.groupBy("source").agg(
        F.expr("sum(size * copies) AS source_size")
    )
    raw_weights = [
        F.nanvl(F.get("weights", knot).cast("double"), F.lit(0.0)) for knot in knots
    ]
    schedules = curriculum.schedules.groupBy("source").agg(
        F.array(
            *(F.sum(F.greatest(weight, F.lit(0.0))) for weight in raw_weights)
        ).alias("weights")
    )
    sources = stage(
        join_null_safe(source_sizes, schedules, ["source"], "left"), "sources"
    )
    weights = [F.coalesce(F.col("weights")[knot], F.lit(0.0)) for knot in knots]
    weight_totals = sources.agg(*map(_deterministic_sum, weights)).first()
    shares = [weight / (total or 1.0) for weight, total in zip(weights, weight_totals)]
    areas = [F.lit(0.0)]
    for span, (start, end) in zip(curriculum.spans, pairwise(shares)):
        areas.append(areas[-1] + span * (start + end) / 2)
    integrals = named(shares=F.array(*shares), areas=F.array(*areas), weight=areas[-1])
    return sources.select("source", "source_size", *integrals)


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Allocate the volume by weight, redistributing any excess over a source's cap (water-filling).

    `scale` is the allocation per unit of weight. It increases as more sources reach their caps.
    """
    cap = curriculum.max_epochs * F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    prev_n_capped = -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        n_capped, corpus_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            _deterministic_sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * scale)
            )
        prev_n_capped = n_capped
        scale = (curriculum.volume * corpus_size - (capped_size or 0)) / uncapped_weight


def _demand_to_position(demand: Column, curriculum: Curriculum) -> Column:
    """Invert a source's integrated share to find the position where it reaches `demand` words."""
    area = demand / F.col("target") * F.col("weight")
    knot = F.size(F.filter("areas", lambda knot_area: knot_area < area)) - 1
    remaining_area = area - F.get("areas", knot)
    span = F.get(F.lit(curriculum.spans), knot)
    share = F.get("shares", knot)
    slope = (F.get("shares", knot + 1) - share) / span
    share_at_position = F.sqrt(
        F.greatest(share * share + 2 * slope * remaining_area, F.lit(0.0))
    )
    start = F.get(F.lit([float(position) for position in curriculum.knots]), knot)
    return start + 2 * remaining_area / (share + share_at_position)


def _with_final_epoch(sources: DataFrame, queued: DataFrame) -> DataFrame:
    """Add the number of full `epochs`, the remaining target `rest` and its best-fit `closer`.

    Of the unsampled documents that fit the gap, `filler` is the largest and `fitting` is their
    total size.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    sources = sources.withColumns({"epochs": epochs, "rest": remainder})
    unsampled = join_null_safe(queued, sources, ["source"]).where(
        "mass > 0 AND ahead + mass > rest"
    )
    # Staging makes the join inputs plain scans, so AQE can handle skew from large sources.
    gaps = stage(
        unsampled.groupBy("source").agg(F.expr("max(rest - ahead) AS gap")), "gaps"
    )
    candidates = join_null_safe(unsampled, gaps, ["source"]).where("mass < 2 * gap")
    best_fits = candidates.groupBy("source").agg(
        F.expr("min(struct(abs(mass - gap) AS miss, ahead, gap)) AS closer"),
        F.expr("max(struct(mass, ahead)) FILTER (WHERE mass <= gap) AS filler"),
        F.expr("sum(mass) FILTER (WHERE mass <= gap) AS fitting"),
    )
    return stage(join_null_safe(sources, best_fits, ["source"], "left"), "sources")


def _build_source_queues(
    sizes: DataFrame, sources: DataFrame, curriculum: Curriculum
) -> DataFrame:
    """Return each document with its queue offset `ahead` and its source's final-epoch plan.

    Only sources blocked by a long document are requeued. Each pass at least halves their gap or
    exhausts the documents that fit, so the number of passes is logarithmic in the tolerance.
    """
    could_improve = F.expr("fitting > closer.gap - closer.miss")
    exceeds_tolerance = F.col("closer.miss") > curriculum.tolerance * F.col("target")
    needs_requeue = (exceeds_tolerance & could_improve).eqNullSafe(True)
    next_priority = (
        F.when(F.expr("ahead + mass <= rest"), 0)
        .when(F.expr("ahead = filler.ahead"), 1)
        .when(F.expr("mass <= closer.gap - filler.mass"), 2)
        .otherwise(3)
    )
    random_key = F.xxhash64(F.lit(curriculum.seed), "doc_id")
    total_size = F.col("size") * F.col("copies")
    pending = sizes.withColumns(
        {"turn": F.lit(0), "lot": random_key, "mass": total_size}
    )
    sort_columns = ["turn", "lot", "doc_id", "size"]
    finalized = []
    while True:
        queued = stage(
            with_exclusive_prefix_sums(
                pending, ["source"], sort_columns, ahead=total_size
            ),
            "queues",
        )
        final_epochs = _with_final_epoch(sources, queued)
        queued = join_null_safe(queued, final_epochs, ["source"])
        finalized.append(queued.where(~needs_requeue))
        if final_epochs.where(needs_requeue).isEmpty():
            return reduce(DataFrame.unionByName, finalized)
        pending = (
            queued.where(needs_requeue)
            .withColumn("turn", next_priority)
            .select(pending.columns)
        )


def _draw_offsets(curriculum: Curriculum) -> Column:
    """Return the source demand values at which a queued document is sampled."""
    total_size = F.col("mass")
    offset = F.col("ahead")
    epochs = F.col("epochs")

    def compute_demand(epoch: Column) -> Column:
        within_target = (epoch < epochs) | (offset + total_size <= F.col("rest"))
        return (
            F.when((total_size == 0) | (epoch > epochs), None)
            .when(within_target, epoch * F.col("source_size") + offset + total_size / 2)
            .when(
                offset == F.col("closer.ahead"),
                F.col("target") - F.col("closer.gap") / 2,
            )
        )

    return F.array_compact(
        F.transform(F.lit(list(range(curriculum.max_epochs))), compute_demand)
    )


def assign_positions(sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add `source_size`, `target` and `positions` to the output of `measure_documents`.

    `positions` holds a training position from 0 to 1 for each time the document is sampled, and
    may be empty. The amount sampled from a source is within half a document of its target.

    Null is treated as a regular source. Missing, null and negative weights are treated as 0, and
    multiple schedules for a source are summed. Documents of size 0 are never sampled. The result
    is deterministic for the given rows and seed. Empty input returns an empty result.
    """
    sources = _with_targets(_integrate_schedules(sizes, curriculum), curriculum)
    positions = F.transform(
        _draw_offsets(curriculum),
        lambda demand: _demand_to_position(demand, curriculum),
    )
    return _build_source_queues(sizes, sources, curriculum).select(
        *sizes.columns, "source_size", "target", positions.alias("positions")
    )


def training_order(
    docs: DataFrame, plan: DataFrame, size: Column | None = None
) -> DataFrame:
    """Return `docs` repeated once per `position` in `plan`, globally sorted by that position.

    `size` must match the expression passed to `measure_documents`. Ties are broken by source and
    id. An existing `position` column is overwritten, and all others are preserved.
    """
    sampled_keys = plan.where(F.size("positions") > 0).select(
        *_DOC_KEY_COLUMNS, "positions"
    )
    sampled_docs = join_null_safe(
        nest(docs, **_doc_key_exprs(size)),
        stage(sampled_keys, "draws"),
        _DOC_KEY_COLUMNS,
    )
    exploded = sampled_docs.withColumn("position", F.explode("positions"))
    return unnest(
        exploded.orderBy("position", "source", "doc_id"), position=F.col("position")
    )
