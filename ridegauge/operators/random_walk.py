"""The stationary distribution of a random walk with restarts (Brin and Page's PageRank, 1998)."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.operators.joins import join_aggregate
from ridegauge.sources.scratch import materialize, materialize_with_metrics, release

_STEPS_PER_PASS = 6
_TOTAL_AGGREGATES = {
    "nodes": "count(*)",
    "visits": "sum(visits)",
    "restarts": "sum(restart * visits)",
}


def compute_stationary_distribution(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each `node`'s stationary probability, `share`, from edges with `origin`, `destination` and `weight`.

    With probability `damping` the walk follows an outgoing edge, chosen by weight. Otherwise, and at dangling
    nodes, it restarts at a random node. A node's share is therefore proportional to its expected visits between
    two restarts, `1 + damping * inflow`, and each iteration takes one join and one aggregation.

    At convergence there is one restart per node. Normalizing visits to that before each pass removes the error in
    their total, which would otherwise decay most slowly. Iteration stops when the residual of a pass's last step,
    collected during materialization, shows that the shares cannot change by more than `tolerance` in L1 norm.
    """
    outflow = edges.groupBy("origin").agg(F.sum("weight").alias("outflow"))
    probability = (damping * F.col("weight") / F.col("outflow")).alias("chance")
    normalized_edges = join_aggregate(edges, outflow, ["origin"]).select(
        F.col("origin").alias("node"), "destination", probability
    )
    endpoints = edges.select(
        F.posexplode(F.array("origin", "destination")).alias("end", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.when(F.min("end") == 0, 1 - damping).otherwise(1.0).alias("restart")
    )
    visits, metrics = materialize_with_metrics(
        nodes.withColumn("visits", F.lit(1.0)), **_TOTAL_AGGREGATES
    )
    # A zero-probability self-loop retains each node even if it has no incoming edges.
    self_loops = visits.selectExpr(
        "node", "node AS destination", "0D AS chance", "restart"
    )
    transitions = materialize(
        self_loops.unionByName(normalized_edges, allowMissingColumns=True)
    )

    error = inf if metrics.nodes else 0.0
    while error > tolerance:
        previous_visits = visits
        visits = visits.withColumn(
            "visits", F.col("visits") * (metrics.nodes / metrics.restarts)
        )
        for _ in range(_STEPS_PER_PASS):
            visits = _propagate_visits(visits, transitions)
        visits, metrics = materialize_with_metrics(
            visits, residual="sum(abs(visits - previous))", **_TOTAL_AGGREGATES
        )
        error = 2 * damping / (1 - damping) * metrics.residual / metrics.visits
        release(previous_visits)
    release(transitions)
    return visits.select(
        "node", F.try_divide("visits", F.lit(metrics.visits)).alias("share")
    )


def _propagate_visits(visits: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one iteration. Only self-loops have a non-null `restart`, so they also supply the `previous` visits."""
    by_destination = (
        visits.select("node", "visits")
        .join(transitions, "node")
        .groupBy(F.col("destination").alias("node"))
    )
    return by_destination.agg(
        F.max_by("visits", "restart").alias("previous"),
        F.max("restart").alias("restart"),
        F.expr("1 + sum(chance * visits) AS visits"),
    )
