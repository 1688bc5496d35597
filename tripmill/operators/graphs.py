"""Graph algorithms over edge lists with the columns `source` and `target`."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    raise_error,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripmill.operators.joins import MAX_BROADCAST_ROWS, join_skewed
from tripmill.sources.scratch import IterationCheckpointer, materialize, materialized

# At this node count, the cost matrix broadcast by `cheapest_paths` is 32 MB.
MAX_PATH_NODES = 2048


def _relabel(df: DataFrame, columns: Sequence[str], labels: DataFrame) -> DataFrame:
    """Replace the nodes in `columns` with their labels, if any. Uses a skew join, as one node may be in most rows."""
    relabelled = df
    for column in columns:
        relabelled = join_skewed(
            relabelled,
            labels.toDF(column, "_label"),
            [column],
            df.columns,
            "left",
            outline=df,
        )
        relabelled = relabelled.withColumn(column, coalesce("_label", column)).select(
            *df.columns
        )
    return relabelled


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected `component` label to each `node` that has an edge to another node.

    In each iteration a node takes the label of its lowest-ranked neighbour or keeps its own, and nodes
    with the same label are contracted. Ranks are rehashed every time, so any graph, even a long chain,
    shrinks by a constant factor: there are O(log n) iterations, each over fewer edges than the last
    (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions").
    """
    endpoints = (
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    checkpointer = IterationCheckpointer()
    label_history = []
    with ExitStack() as stack:
        for seed in count():
            edges = checkpointer.store(
                edges.filter(col("source") != col("target"))
                .select(*endpoints)
                .distinct()
            )
            if edges.isEmpty():
                break
            ranked = [
                struct(xxhash64(lit(seed), column), col(column).alias("node"))
                for column in edges.columns
            ]
            candidates = edges.select(
                explode(array(edges.columns)).alias("node"),
                least(*ranked).alias("offer"),
            )
            labels = candidates.groupBy("node").agg(
                F.min("offer")["node"].alias("component")
            )
            label_history.append(stack.enter_context(materialized(labels)))
            edges = _relabel(edges, edges.columns, label_history[-1])
        components = (
            label_history.pop() if label_history else edges.toDF("node", "component")
        )
        for labels in reversed(label_history):
            components = _relabel(labels, ["component"], components)
        return checkpointer.store(components)


def _build_transitions(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the PageRank transition probabilities, routing all teleportation through a virtual null node.

    This makes each step a single join, where teleportation would otherwise need a global sum. The null
    node keeps half of its score so the random walk cannot oscillate when most nodes are dangling.
    """
    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    links = edges.join(out_weights, "source").select(
        "source", "target", damping * col("weight") / col("leaving")
    )
    teleport_prob = when(isnull("leaving"), 1.0).otherwise(1 - damping)
    to_virtual = nodes.join(out_weights, col("node") == col("source"), "left").select(
        "node", virtual_node, teleport_prob
    )
    uniform_prob = lit(0.5 / max(node_count, 1))
    from_virtual = nodes.select(
        virtual_node, explode(array("node", virtual_node)), uniform_prob
    )
    return (
        links.union(to_virtual).union(from_virtual).toDF("source", "target", "chance")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`. Scores sum to 1.

    A node distributes its score over its outgoing edges by `weight`, or over all nodes if it has none.
    Iteration stops once the L1 change across several steps is at most `tolerance` times the total score.
    """
    steps_per_checkpoint = 6
    node_count = nodes.count()
    transitions = materialize(_build_transitions(nodes, node_count, edges, damping))
    # With few nodes, broadcast the scores so the edges stay partitioned by target for the aggregation.
    use_broadcast = node_count < MAX_BROADCAST_ROWS
    transitions = transitions.repartition("target") if use_broadcast else transitions
    scores = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("chance").alias("score")
    )
    delta = math.inf
    total_score = 1.0
    checkpointer = IterationCheckpointer()
    while delta > tolerance * total_score:
        next_scores = scores
        for _ in range(steps_per_checkpoint):
            next_scores = broadcast(next_scores) if use_broadcast else next_scores
            contributions = transitions.join(
                next_scores, col("source").eqNullSafe(col("node"))
            )
            next_scores = contributions.groupBy(col("target").alias("node")).agg(
                expr("sum(score * chance) AS score")
            )
        comparison = checkpointer.store(
            next_scores.join(scores.toDF("node", "earlier"), "node", "left")
        )
        totals = comparison.filter(isnotnull("node")).agg(
            expr("sum(abs(score - earlier))"), F.sum("score")
        )
        delta, total_score = totals.fillna(0.0).first()
        scores = comparison.drop("earlier")
    return scores.filter(isnotnull("node")).select(
        "node", try_divide("score", lit(total_score)).alias("score")
    )


def cheapest_paths(edges: DataFrame, node_count: int) -> DataFrame:
    """Compute all-pairs shortest paths by total `cost`, then fewest `hops`, for connected pairs of distinct nodes.

    Nodes are the integers below `node_count`; edges have an integer `cost` from 0 to 2**32. This
    bounds the cost matrix regardless of input size, so it is broadcast and the origins are
    partitioned across tasks. Joins would instead emit every pair of edges that share a node.
    """
    if node_count > MAX_PATH_NODES:
        raise ValueError(
            f"paths between all pairs need at most {MAX_PATH_NODES} nodes, not {node_count}"
        )
    spark, unreachable = edges.sparkSession, 1 << 60

    def validate_node(column: str) -> Column:
        in_range = col(column).between(0, node_count - 1)
        return (
            when(in_range, col(column).cast("long"))
            .otherwise(raise_error(f"{column} is no node"))
            .alias(column)
        )

    edge_costs = (
        edges.groupBy(validate_node("source"), validate_node("target"))
        .agg(F.min("cost").cast("long"))
        .toArrow()
    )
    sources, targets, costs = (column.to_numpy() for column in edge_costs.columns)
    # A shortest path has fewer than `node_count` hops, so one packed integer sorts by cost, then hops.
    matrix = np.full((node_count, node_count), unreachable)
    matrix[sources, targets] = costs * node_count + 1
    broadcast_matrix = spark.sparkContext.broadcast(matrix)

    def find_shortest_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for origin in (
            origin for batch in batches for origin in batch["id"].to_pylist()
        ):
            distances = np.full(node_count, unreachable)
            distances[origin] = 0
            frontier = np.array([origin])
            while frontier.size:
                candidates = (
                    distances[frontier, None] + broadcast_matrix.value[frontier]
                ).min(axis=0)
                frontier = np.flatnonzero(candidates < distances)
                distances[frontier] = candidates[frontier]
            reachable = np.flatnonzero((distances > 0) & (distances < unreachable))
            cost, hops = np.divmod(distances[reachable], node_count)
            columns = (
                np.full_like(reachable, origin),
                reachable,
                cost,
                hops.astype(np.int32),
            )
            yield pa.record_batch(
                list(columns), names=["source", "target", "cost", "hops"]
            )

    return spark.range(node_count).mapInArrow(
        find_shortest_paths, "source bigint, target bigint, cost bigint, hops int"
    )
