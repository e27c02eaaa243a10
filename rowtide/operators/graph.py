"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are checkpointed to shared storage, which truncates lineage and limits
recomputation after an executor failure to the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import salted_join
from rowtide.scratch import release_materialized, materialize, replace_materialized

# Number of PageRank iterations between checkpoints of the scores.
STEPS_PER_CHECKPOINT = 6


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a, b`` with its ``component``'s minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and even a long chain needs only
    a logarithmic number of iterations in practice. Self-loops are ignored.
    """
    oriented = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(
        oriented.filter(F.col("high") != F.col("low")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = replace_materialized(
            edges, _small_star(_large_star(edges), like=edges), "links"
        )
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return members.unionByName(roots.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("n") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(edges, min_neighbours, ["high"], "inner", like)
    member = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(member.alias("high"), F.col("lowest").alias("low")).distinct()


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``successor`` from each ``node`` until it is null. Chains must be acyclic.

    Sets ``outcome`` to that of the terminal node and ``length`` to the number of nodes visited.
    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    state = materialize(nodes.withColumn("length", F.lit(1).cast("long")), "chains")
    has_successor = F.col("successor").isNotNull()
    while not state.filter(has_successor).isEmpty():
        successors = state.select(
            F.col("node").alias("successor"),
            F.struct("successor", "outcome", "length").alias("_ahead"),
        )
        advanced = salted_join(
            state.filter(has_successor), successors, ["successor"], "inner"
        ).withColumns(
            {
                "successor": F.col("_ahead.successor"),
                "outcome": F.col("_ahead.outcome"),
                "length": F.col("length") + F.col("_ahead.length"),
            }
        )
        next_state = state.filter(~has_successor).unionByName(advanced.drop("_ahead"))
        state = replace_materialized(state, next_state, "chains")
    return state.drop("successor")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from distinct ``source, target, weight`` edges.

    The random walk follows an edge with probability ``damping``; otherwise, and always from a
    dangling node, it teleports to a random node. Each iteration joins the scores to the edges and
    sums the contributions per target. The teleport term is recomputed at each checkpoint and held
    constant in between. Iteration stops once the L1 error is provably within ``tolerance``.
    """
    edges = edges.withColumnRenamed("source", "node")
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    transition_prob = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = salted_join(edges, out_weights, ["node"], "inner").select(
        "node", "target", transition_prob
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the scores.
    transitions = materialize(
        transitions.union(nodes.select("node", "node", F.lit(0.0))), "moves"
    )
    teleport_prob = (
        F.when(F.isnull("total"), 1.0).otherwise(1 - damping).alias("jump_chance")
    )
    initial_state = nodes.join(out_weights, "node", "left").select(
        "node", teleport_prob
    )
    state = materialize(initial_state.withColumn("score", F.lit(1.0)), "scores")
    teleport_expr = F.avg(F.col("jump_chance") * F.col("score"))
    (teleport_score,) = state.agg(teleport_expr).first()
    contraction = damping**STEPS_PER_CHECKPOINT
    while True:
        scores = state.select("node", "score")
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = transitions.join(scores, "node")
            new_score = F.sum(F.col("share") * F.col("score")) + F.lit(teleport_score)
            scores = contributions.groupBy(F.col("target").alias("node")).agg(
                new_score.alias("score")
            )
        previous_state = state.select(
            "node", "jump_chance", F.col("score").alias("earlier")
        )
        state = replace_materialized(
            state, previous_state.join(scores, "node"), "scores"
        )
        delta_expr = F.sum(F.abs(F.col("score") - F.col("earlier")))
        total_score, delta, teleport_score = state.agg(
            F.sum("score"), delta_expr, teleport_expr
        ).first()
        if (
            not delta
            or 2 * delta / total_score * contraction / (1 - contraction) <= tolerance
        ):
            release_materialized(transitions)
            return state.select("node", (F.col("score") / total_score).alias("score"))
