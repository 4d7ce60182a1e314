"""Weighted PageRank with one shuffle per iteration.

When dangling nodes distribute their score uniformly, the scores are proportional to the solution
of x = 1 + damping * (flow of x along the edges). Solving this needs no global sum between
iterations, so many iterations run as one job. After each job, its last iterates are combined by
reduced rank extrapolation (Sidi, 2008), which nearly halves the number of iterations.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.operators.joins import join_salted
from inktrail.operators.skew import max_group_rows
from inktrail.session import cached, materialize, new_scratch_path
from inktrail.sources.tables import write_table

STEPS_PER_JOB = 20
EXTRAPOLATION_STEPS = 8
MAX_JOBS = 25

_PARTITION_ROWS = 50_000
_VERTEX_KEYS = ["vertex", "copy"]


def _build_vertices(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `source` with its `vertex` ID, constant term `base` and total outgoing weight.

    A vertex with too many edges for one task has them divided among `copies` replicas.
    """
    max_degree = max_group_rows(edges.sparkSession)
    out_degree = F.count("weight")
    sources = nodes.select(
        F.col("node").alias("source"), F.lit(1.0).alias("base")
    ).unionByName(
        edges.select("source", F.col("weight").cast("double")), allowMissingColumns=True
    )
    vertices = sources.groupBy("source").agg(
        F.coalesce(F.max("base"), F.lit(0.0)).alias("base"),
        F.sum("weight").alias("outgoing"),
        F.when(out_degree > max_degree, F.ceil(out_degree / max_degree))
        .otherwise(0)
        .alias("copies"),
    )
    return materialize(vertices.withColumn("vertex", F.monotonically_increasing_id()))


def _build_transitions(
    vertices: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build transitions that send a `share` of a vertex's value to another, or all to a replica.

    Each vertex also has a self-loop with a non-null `base`, which supplies the constant term
    and preserves earlier iterates.
    """
    num_replicas = F.col("copies")
    replica_id = F.col("copy")
    zero = F.lit(0)
    null = F.lit(None)
    targets = vertices.select(
        F.col("source").alias("target"), F.col("vertex").alias("to_vertex")
    )
    indexed_edges = materialize(join_salted(edges, targets, ["target"], "source"))
    effective_damping = F.when(F.col("base") > 0, damping).otherwise(1.0)
    flows = join_salted(
        indexed_edges, vertices.where(F.col("outgoing") != 0), ["source"], "target"
    ).select(
        "vertex",
        F.when(
            num_replicas > 0, F.pmod(F.xxhash64("target"), num_replicas) + 1
        ).otherwise(0),
        "to_vertex",
        zero,
        effective_damping * F.col("weight") / F.col("outgoing"),
        null,
    )
    instances = vertices.withColumn("copy", F.explode(F.sequence(zero, num_replicas)))
    to_replicas = instances.where(replica_id > 0).select(
        "vertex", zero, "vertex", replica_id, F.lit(1.0), null
    )
    base_term = F.when(replica_id == 0, F.col("base")).otherwise(0.0)
    self_loops = instances.select(
        "vertex", replica_id, "vertex", replica_id, F.lit(0.0), base_term
    )
    columns = [*_VERTEX_KEYS, "to_vertex", "to_copy", "share", "base"]
    return (
        flows.toDF(*columns)
        .union(to_replicas.toDF(*columns))
        .union(self_loops.toDF(*columns))
    )


def _create_iteration_session(transitions: DataFrame) -> SparkSession:
    """Create a separate session that plans each job once and compiles identical steps once.

    AQE is unnecessary: all iterations have the same size, and vertex replicas prevent skew.
    """
    spark = transitions.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    num_partitions = math.ceil(transitions.count() / _PARTITION_ROWS)
    settings = spark.conf.getAll | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
        partitions_key: str(
            max(2, min(num_partitions, int(spark.conf.get(partitions_key))))
        ),
    }
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _iterate(values: DataFrame, transitions: DataFrame) -> DataFrame:
    """Iterate from column x0 and return the last iterates as columns x0, x1 and so on."""
    latest = 0
    for step in range(STEPS_PER_JOB):
        retained_indices = range(
            latest + 1 if step >= STEPS_PER_JOB - EXTRAPOLATION_STEPS else 0
        )
        agg_exprs = [
            f"max(if(base IS NULL, NULL, x{i})) AS x{i}" for i in retained_indices
        ]
        agg_exprs.append(
            f"max(base) + sum(share * x{latest}) AS x{len(retained_indices)}"
        )
        values = (
            transitions.join(values.hint("merge"), _VERTEX_KEYS)
            .groupBy(F.expr("to_vertex AS vertex"), F.expr("to_copy AS copy"))
            .agg(*map(F.expr, agg_exprs))
        )
        latest = len(retained_indices)
    return values


def _extrapolate(iterates: DataFrame) -> tuple[Column, float]:
    """Return the combination of iterates minimizing the relative residual, and its max residual."""
    steps = range(EXTRAPOLATION_STEPS)
    deltas = iterates.selectExpr(
        *(
            f"(x{i + 1} - x{i}) / greatest(abs(x{EXTRAPOLATION_STEPS}), 1) AS d{i}"
            for i in steps
        )
    )
    upper = np.triu_indices(EXTRAPOLATION_STEPS)
    products = deltas.selectExpr(
        *(f"coalesce(sum(d{i} * d{j}), 0)" for i, j in zip(*upper))
    ).first()
    gram = np.zeros((EXTRAPOLATION_STEPS, EXTRAPOLATION_STEPS))
    gram[upper] = gram.T[upper] = list(products)
    if gram[-1, -1] == 0:
        return F.col(f"x{EXTRAPOLATION_STEPS}"), 0.0
    regularized_gram = gram / gram.trace() + 1e-14 * np.eye(EXTRAPOLATION_STEPS)
    weights = np.linalg.solve(regularized_gram, np.ones(EXTRAPOLATION_STEPS))
    weights = (weights / weights.sum()).tolist()
    residual = deltas.agg(
        F.max(F.abs(sum(weights[i] * F.col(f"d{i}") for i in steps)))
    ).first()[0]
    return sum(weights[i] * F.col(f"x{i + 1}") for i in steps), residual


def _solve(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Return the fixed point as `vertex` and `value`, writing each job's iterates to a table."""
    spark = transitions.sparkSession
    scratch_dir = new_scratch_path(spark, "pagerank")
    iteration_session = _create_iteration_session(
        write_table(transitions, "transitions", f"{scratch_dir}/transitions")
    )
    transitions = iteration_session.read.schema(transitions.schema).parquet(
        f"{scratch_dir}/transitions"
    )
    values = transitions.where(F.isnotnull("base")).select(
        *_VERTEX_KEYS, F.col("base").alias("x0")
    )
    with cached(
        transitions.repartition(*_VERTEX_KEYS).sortWithinPartitions(*_VERTEX_KEYS)
    ) as partitioned:
        for job in range(MAX_JOBS):
            iterates = write_table(
                _iterate(values, partitioned), "iterates", f"{scratch_dir}/{job}"
            )
            extrapolated, residual = _extrapolate(iterates)
            if residual <= tolerance:
                converged = spark.read.schema(iterates.schema).parquet(
                    f"{scratch_dir}/{job}"
                )
                return converged.where("copy = 0").select(
                    "vertex", extrapolated.alias("value")
                )
            values = iterates.select(*_VERTEX_KEYS, extrapolated.alias("x0"))
    raise RuntimeError(f"PageRank still moves by {residual:.1e} after {MAX_JOBS} jobs")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the `score` of each `node` from `(source, target, weight)` edges. Scores sum to 1.

    A vertex that has edges but is not in `nodes` is a pass-through: it gets no score and forwards
    everything it receives. Iteration stops when another step would change no score by more than
    the relative `tolerance`. `edges` is read several times.
    """
    vertices = _build_vertices(nodes, edges)
    values = _solve(_build_transitions(vertices, edges, damping), tolerance)
    scores = materialize(vertices.where(F.col("base") > 0).join(values, "vertex"))
    score = F.col("value") / scores.agg(F.sum("value")).scalar()
    return scores.select(F.col("source").alias("node"), score.alias("score"))
