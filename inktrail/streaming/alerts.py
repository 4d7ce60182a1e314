"""Events and alerts derived from the change feed, for downstream notifications."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inktrail.functions.status import TERMINAL_STATUSES, PENDING_STATUSES, has_status
from inktrail.functions.timestamps import time_literal
from inktrail.operators.documents import accepted_envelopes
from inktrail.operators.ordered import ordered_groups, previous_row
from inktrail.schemas import Table, month_partition_expr
from inktrail.session import materialize
from inktrail.sources.store import Store, Transaction
from inktrail.streaming.base import start_job

KNOWN_STATUSES = Table(
    "known_statuses",
    {"envelope_id": "string", "status": "string", "known_since": "timestamp_ntz"},
    key=("envelope_id",),
    part=month_partition_expr("known_since"),
)

STATUS_TRANSITIONS = Table(
    "status_transitions",
    {
        "seq": "bigint",
        "envelope_id": "string",
        "fetched_at": "timestamp_ntz",
        "is_new": "boolean",
        "from_status": "string",
        "to_status": "string",
    },
)

DEADLINES = Table(
    "deadlines",
    {
        "envelope_id": "string",
        "pending_since": "timestamp_ntz",
        "due_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
    },
    key=("envelope_id",),
    part=month_partition_expr("coalesce(due_at, closed_at)"),
)

OVERDUE_ALERTS = DEADLINES.named("overdue_alerts")

_OVERDUE_CLOCK_KEY = "overdue_clock"


def _read_matching_rows(
    run: Transaction, table: Table, envelopes: DataFrame
) -> DataFrame:
    return run.read(table).join(
        envelopes.select("envelope_id").distinct(), "envelope_id", "semi"
    )


def stage_transitions(run: Transaction, snapshots: DataFrame) -> None:
    """Append an event for each snapshot whose envelope is new or has changed status.

    An envelope's stored status is unioned with its snapshots with a null `seq`, which sorts first.
    """
    incoming = materialize(snapshots)
    existing = materialize(_read_matching_rows(run, KNOWN_STATUSES, incoming))
    history = incoming.unionByName(existing, allowMissingColumns=True)
    timeline = ordered_groups(history, ["envelope_id"], ["seq"]).scan(
        before=previous_row("status")
    )
    is_new = F.isnull("before")
    transitions = timeline.rows.where(
        F.isnotnull("seq") & (is_new | ~F.equal_null("before.status", "status"))
    ).withColumns(
        {
            "is_new": is_new,
            "from_status": F.col("before.status"),
            "to_status": F.col("status"),
        }
    )
    events = run.append(STATUS_TRANSITIONS, transitions)
    latest = events.groupBy("envelope_id").agg(
        F.max_by("to_status", "seq").alias("status"),
        F.max("fetched_at").alias("known_since"),
    )
    run.merge(
        KNOWN_STATUSES,
        latest,
        latest.union(existing.join(latest, "envelope_id", "semi")),
    )


def start_status_transitions(
    feed: DataFrame, store: Store, envelopes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `STATUS_TRANSITIONS` from a feed that arrives in `seq` order.

    On the first start, `KNOWN_STATUSES` is initialized from `envelopes`.
    """
    run = store.begin()
    if not run.holds(KNOWN_STATUSES):
        run.replace(
            KNOWN_STATUSES, envelopes.withColumn("known_since", F.col("created_at"))
        )
        run.commit()
    snapshots = accepted_envelopes(feed).select(
        "envelope_id", "seq", "fetched_at", "status"
    )
    return start_job(
        snapshots, store, STATUS_TRANSITIONS.name, stage_transitions, interval
    )


def stage_alerts(run: Transaction, snapshots: DataFrame, patience: timedelta) -> None:
    """Advance the event-time clock, raise newly due alerts and re-evaluate those of `snapshots`.

    `DEADLINES` is the job's only state table. It is partitioned by due month, so an expired
    deadline is found without another snapshot of its envelope or a full table scan.
    """
    changed_at = F.col("changed_at")
    due_at = F.col("due_at")
    milestones = materialize(
        snapshots.groupBy("envelope_id").agg(
            F.min(F.when(has_status(*PENDING_STATUSES), changed_at)).alias(
                "pending_since"
            ),
            F.min(F.when(has_status(*TERMINAL_STATUSES), changed_at)).alias(
                "closed_at"
            ),
            F.max(changed_at).alias("latest"),
        )
    )
    prev_clock = datetime.fromisoformat(
        run.marks.get(_OVERDUE_CLOCK_KEY, datetime.min.isoformat())
    )
    clock = max(prev_clock, milestones.agg(F.max("latest")).first()[0] or prev_clock)
    incoming = milestones.dropna("all", subset=["pending_since", "closed_at"])
    existing = materialize(_read_matching_rows(run, DEADLINES, incoming))
    updated = materialize(
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("envelope_id")
        .agg(*(F.min(name).alias(name) for name in ("pending_since", "closed_at")))
        .withColumn("due_at", F.col("pending_since") + F.lit(patience))
    )
    run.merge(DEADLINES, updated, existing.unionByName(updated))

    was_due = due_at < time_literal(prev_clock)
    newly_due = run.read(DEADLINES).where(~was_due & (due_at < time_literal(clock)))
    candidates = newly_due.unionByName(updated.where(was_due))
    overdue = candidates.where(F.isnull("closed_at") | (F.col("closed_at") > due_at))
    run.merge(OVERDUE_ALERTS, overdue, overdue.unionByName(existing.where(was_due)))
    run.marks[_OVERDUE_CLOCK_KEY] = clock.isoformat()


def start_overdue_alerts(
    feed: DataFrame,
    store: Store,
    patience: timedelta = timedelta(hours=72),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `OVERDUE_ALERTS`: envelopes not closed within `patience` of becoming pending.

    The clock is the latest event time seen, so replaying old data raises the same alerts.
    """
    timestamped = accepted_envelopes(feed.where(F.isnotnull("changed_at")))
    snapshots = timestamped.select("envelope_id", "status", "changed_at")
    stage_batch = partial(stage_alerts, patience=patience)
    return start_job(snapshots, store, OVERDUE_ALERTS.name, stage_batch, interval)
