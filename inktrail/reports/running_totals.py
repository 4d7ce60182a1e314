"""Monthly volume and KPIs, maintained incrementally from changed envelopes.

The store holds the last counted facts for each envelope and the additive measures for each
month. A load subtracts the superseded versions and adds the new ones; because the measures are
integers, the result matches a full recomputation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.measures import (
    TALLIES,
    envelope_tallies,
    mean_hours,
    summed_tallies,
)
from inktrail.functions.timestamps import hours_to_sign
from inktrail.reports.views import creation_month, kpis_from_totals, aggregate_totals_by
from inktrail.schemas import Table
from inktrail.session import materialize, run_concurrently
from inktrail.sources.store import Snapshot, Store, Transaction

_FACT_COLUMNS = {"year_month": "string", "status": "string", "hours_to_sign": "double"}

COUNTED_VERSIONS = Table(
    "counted_versions",
    {"envelope_id": "string", "seq": "bigint", **_FACT_COLUMNS},
    key=("envelope_id",),
    part="year_month",
)

MONTHLY_VOLUME = Table(
    "monthly_volume",
    {
        "year_month": "string",
        **dict.fromkeys(TALLIES, "bigint"),
        "avg_hours_to_sign": "double",
    },
)


def extract_facts(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns needed for the running totals from accepted snapshots."""
    hours = hours_to_sign(F.col("sent_at"), F.col("completed_at")).alias(
        "hours_to_sign"
    )
    return snapshots.select(
        *extra_columns, "envelope_id", "seq", creation_month(), "status", hours
    )


def _stage_report(txn: Transaction, monthly_totals: DataFrame) -> None:
    txn.replace(MONTHLY_VOLUME, monthly_totals.select("*", mean_hours()))


def initialize_totals(store: Store, envelopes: DataFrame) -> None:
    """Compute the initial totals from the stored envelopes. No-op if totals already exist."""
    txn = store.begin()
    if txn.holds(MONTHLY_VOLUME):
        return
    facts = envelopes.select("*", creation_month(), F.lit(None).alias("seq"))
    run_concurrently(
        store.spark,
        lambda: txn.replace(COUNTED_VERSIONS, facts),
        lambda: _stage_report(txn, aggregate_totals_by(facts, "year_month")),
    )
    txn.commit()


def stage_load(txn: Transaction, facts: DataFrame) -> None:
    """Apply one batch from `extract_facts`, ignoring rows no newer than the stored `seq`."""
    old, new = F.col("old"), F.col("new")
    version = F.struct("seq", *_FACT_COLUMNS)
    latest = materialize(facts.groupBy("envelope_id").agg(F.max(version).alias("new")))
    existing = txn.read(COUNTED_VERSIONS).join(latest, "envelope_id", "semi")
    changes = materialize(
        existing.select("envelope_id", version.alias("old"))
        .unionByName(latest, allowMissingColumns=True)
        .groupBy("envelope_id")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .where(F.isnotnull(new) & (F.isnull(old["seq"]) | (old["seq"] < new["seq"])))
    )
    upserts = changes.select("envelope_id", "new.*")
    superseded = changes.where(F.isnotnull(old)).select("envelope_id", "old.*")
    measures = envelope_tallies()
    retractions = superseded.withColumns(
        {name: -measure for name, measure in measures.items()}
    )
    monthly_totals = (
        txn.read(MONTHLY_VOLUME)
        .unionByName(upserts.withColumns(measures), allowMissingColumns=True)
        .unionByName(retractions, allowMissingColumns=True)
        .groupBy("year_month")
        .agg(*summed_tallies())
        .where(F.col("total_envelopes") > 0)
    )
    run_concurrently(
        txn.store.spark,
        lambda: txn.merge(COUNTED_VERSIONS, upserts, upserts.union(superseded)),
        lambda: _stage_report(txn, monthly_totals),
    )


def read_monthly_volume(snapshot: Snapshot) -> DataFrame:
    """Read the stored report with the same columns as the monthly volume view."""
    return snapshot.read(MONTHLY_VOLUME).select(
        "year_month",
        F.col("total_envelopes").alias("total_sent"),
        "total_completed",
        "avg_hours_to_sign",
    )


def read_kpis(snapshot: Snapshot) -> DataFrame:
    """Aggregate the stored monthly totals into a single KPI row."""
    return kpis_from_totals(snapshot.read(MONTHLY_VOLUME).agg(*summed_tallies()))
