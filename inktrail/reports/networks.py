"""Graph reports on the relationships between envelopes and between recipients."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.text import email_domain, normalize_text
from inktrail.functions.timestamps import hours_between
from inktrail.operators.graphs import connected_components, trace_to_roots
from inktrail.operators.joins import join_salted
from inktrail.operators.ordered import next_row, ordered_groups, previous_row
from inktrail.operators.pagerank import pagerank
from inktrail.operators.pairs import pairs_sharing_groups
from inktrail.reports.recipients import with_address
from inktrail.session import materialize
from inktrail.sync.backfill import with_raw_json_fields

# Handoffs between two steps with more address pairs than this are routed through a relay vertex.
MAX_DIRECT_EDGES = 100


def trace_replacements(envelopes: DataFrame) -> DataFrame:
    """Each envelope's first attempt, found through `replaces` fields to any depth.

    Links to unknown envelopes or to the envelope itself are ignored.
    """
    attempts = materialize(
        with_raw_json_fields(envelopes, "replaces").select(
            "envelope_id", "replaces", "completed_at"
        )
    )
    edges = (
        attempts.where(F.col("replaces") != F.col("envelope_id"))
        .select(F.col("envelope_id").alias("node"), F.col("replaces").alias("parent"))
        .join(envelopes.select(F.col("envelope_id").alias("parent")), "parent", "semi")
    )
    node_roots = trace_to_roots(edges)
    is_linked = F.isnotnull("node")
    chain_members = materialize(
        attempts.join(node_roots, F.col("envelope_id") == F.col("node"), "left").select(
            "envelope_id",
            "completed_at",
            F.when(is_linked, F.col("root"))
            .otherwise(F.col("envelope_id"))
            .alias("root_id"),
            F.when(is_linked, F.col("depth")).otherwise(0).cast("int").alias("depth"),
        )
    )
    resend_counts = node_roots.groupBy(F.col("root").alias("root_id")).count()
    roots = (
        envelopes.select(F.col("envelope_id").alias("root_id"), "sent_at")
        .join(resend_counts, "root_id", "left")
        .select(
            "root_id",
            "sent_at",
            (F.coalesce("count", F.lit(0)) + 1).alias("chain_size"),
        )
    )
    is_cyclic = F.isnull("root_id")
    acyclic = join_salted(
        chain_members.where(~is_cyclic), roots, ["root_id"], "envelope_id"
    )
    return acyclic.unionByName(
        chain_members.where(is_cyclic), allowMissingColumns=True
    ).select(
        "envelope_id",
        "root_id",
        "depth",
        "chain_size",
        hours_between(F.col("sent_at"), F.col("completed_at")).alias(
            "hours_from_first_send"
        ),
        is_cyclic.alias("is_cyclic"),
    )


def resolve_identities(recipients: DataFrame) -> DataFrame:
    """Cluster addresses that share a recipient name and domain, directly or transitively.

    Matching addresses are linked to their minimum address rather than pairwise. This yields the
    same connected components with a linear number of edges.
    """
    aliases = materialize(
        with_address(recipients)
        .groupBy("address", normalize_text("name").alias("name"))
        .agg(F.count("*").alias("requests"))
    )
    match_keys = ["domain", "name"]
    candidates = aliases.withColumn("domain", email_domain(F.col("address"))).dropna(
        subset=match_keys
    )
    min_addresses = (
        candidates.groupBy(*match_keys)
        .agg(F.min("address").alias("b"), F.count("*").alias("addresses"))
        .where(F.col("addresses") > 1)
    )
    edges = join_salted(
        candidates, min_addresses, match_keys, "address"
    ).withColumnRenamed("address", "a")
    members = materialize(
        aliases.groupBy("address")
        .agg(F.sum("requests").alias("own_requests"))
        .join(connected_components(edges), F.col("address") == F.col("node"), "left")
        .select(
            "address", F.coalesce("root", "address").alias("identity"), "own_requests"
        )
    )
    totals = members.groupBy("identity").agg(
        F.count("*").alias("address_count"), F.sum("own_requests").alias("requests")
    )
    return join_salted(members, totals, ["identity"], "address").select(
        "address", "identity", "address_count", "requests"
    )


def find_co_signers(recipients: DataFrame) -> DataFrame:
    """Find pairs of addresses that both signed at least two of the same envelopes."""
    signatures = with_address(recipients).where(F.isnotnull("signed_at"))
    pairs = pairs_sharing_groups(
        signatures.select(
            F.col("envelope_id").alias("group"), F.col("address").alias("member")
        )
    ).toDF("address_a", "address_b", "together", "signed_a", "signed_b")
    union_size = F.col("signed_a") + F.col("signed_b") - F.col("together")
    return pairs.withColumn("jaccard", F.col("together") / union_size)


def _build_handoff_edges(step_members: DataFrame) -> DataFrame:
    """Build weighted edges from the addresses of each routing step to those of the next.

    To avoid a cross join, two large steps both connect to a relay vertex, which carries the same
    weight over a linear number of edges. That creates a self-loop for an address in both steps,
    which a second relay with negative weight cancels. Relay names start with a space, so they
    cannot collide with addresses.
    """
    step_keys = ["envelope_id", "routing_order"]
    step_columns = ("routing_order", "addresses", "step_rows")
    steps = step_members.groupBy(*step_keys).agg(
        F.count("*").alias("addresses"), F.sum("rows").alias("step_rows")
    )
    ordered_steps = ordered_groups(steps, ["envelope_id"], ["routing_order"]).scan(
        before=previous_row(*step_columns), after=next_row(*step_columns)
    )
    enriched_members = materialize(
        join_salted(step_members, ordered_steps.rows, step_keys, "address")
    )

    def select_endpoints(
        role: str, adjacent_step: str, target_order_column: str
    ) -> DataFrame:
        pair_count = F.col("addresses").cast("double") * F.col(
            f"{adjacent_step}.addresses"
        )
        return enriched_members.where(F.isnotnull(adjacent_step)).select(
            F.concat_ws(" ", F.lit(" step"), target_order_column, "envelope_id").alias(
                "handoff"
            ),
            (pair_count > MAX_DIRECT_EDGES).alias("is_relayed"),
            F.col("address").alias(role),
            F.col("rows").alias(f"{role}_rows"),
            (F.col("rows") * F.col(f"{adjacent_step}.step_rows")).alias(
                f"{role}_weight"
            ),
        )

    sources = select_endpoints("giver", "after", "after.routing_order")
    targets = select_endpoints("taker", "before", "routing_order")
    is_relayed = F.col("is_relayed")
    source = F.col("giver")
    target = F.col("taker")
    pair_weight = F.col("giver_rows") * F.col("taker_rows")
    direct_pairs = sources.where(~is_relayed).join(
        targets.where(~is_relayed), "handoff"
    )
    self_loops = sources.where(is_relayed).join(
        targets.where(is_relayed).withColumnRenamed("taker", "giver"),
        ["handoff", "giver"],
    )
    correction_relay = F.concat(F.lit(" echo "), source)
    edge_dfs = [
        direct_pairs.where(source != target).select(source, target, pair_weight),
        sources.where(is_relayed).select(source, "handoff", "giver_weight"),
        targets.where(is_relayed).select("handoff", target, "taker_weight"),
        self_loops.select(source, correction_relay, -pair_weight),
        self_loops.select(correction_relay, source, -pair_weight),
    ]
    edges = reduce(DataFrame.union, edge_dfs).toDF("source", "target", "weight")
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def rank_handoffs(recipients: DataFrame) -> DataFrame:
    """Compute each address's inbound and outbound handoffs and PageRank in the handoff graph."""
    step_members = materialize(
        with_address(recipients)
        .dropna(subset=["routing_order", "sent_at"])
        .groupBy("envelope_id", "routing_order", "address")
        .agg(F.count("*").alias("rows"))
    )
    edges = materialize(_build_handoff_edges(step_members))
    scores = pagerank(
        step_members.select(F.col("address").alias("node")).distinct(), edges
    )

    def sum_edge_weights(endpoint: str, output_column: str) -> DataFrame:
        return edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(output_column)
        )

    return (
        scores.join(sum_edge_weights("target", "handoffs_in"), "node", "left")
        .join(sum_edge_weights("source", "handoffs_out"), "node", "left")
        .fillna(0, ["handoffs_in", "handoffs_out"])
        .select(F.col("node").alias("address"), "handoffs_in", "handoffs_out", "score")
    )
