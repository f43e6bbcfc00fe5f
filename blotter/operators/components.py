"""Connected components by randomised contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020), with a second step that contracts a whole star in one pass. The number of passes is
logarithmic even for long chains. A high-degree node's edges are never shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import choose_join_strategy, lookup_join, total_bytes
from blotter.scratch import materialise, materialise_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edge list ``(a, b)``.

    Each component is identified by one of its nodes. Nodes with no edge to another are omitted.
    """
    edges, edge_count = _symmetrise_edges(edges)
    contractions = []
    while edge_count:
        parents, edges = _contract(edges, seed=len(contractions))
        contractions.append(parents)
        edges, edge_count = _symmetrise_edges(edges)
    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for parents in reversed(contractions):
        labels = lookup_join(
            parents, labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = labels.select("a", F.coalesce("component", "parent")).toDF(
            "node", "component"
        )
    return _reset_size_estimate(materialise(labels) if contractions else labels)


def _symmetrise_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialise and count the distinct edges in both directions, excluding self-loops."""
    reverse_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    directed_edges = edges.where(F.col("a") != F.col("b")).select(
        F.inline(F.array(F.struct("a", "b"), reverse_edge))
    )
    materialised, metrics = materialise_measured(
        directed_edges.distinct(), rows=F.count("*")
    )
    return _reset_size_estimate(materialised), metrics["rows"]


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each node ``a`` with its ``parent``, and the edges between the parents.

    Nodes are ranked by a seeded hash. The parent is the node's lowest-ranked neighbour or that
    neighbour's own lowest-ranked neighbour, whichever ranks lower.
    """

    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    min_neighbours = edges.groupBy("a").agg(F.min(rank_node("b"))["node"].alias("b"))
    min_neighbours, metrics = materialise_measured(
        min_neighbours, size=total_bytes(min_neighbours)
    )
    # Edges are symmetric, so both endpoint columns have the same hot keys.
    strategy = choose_join_strategy(edges.select("a"), metrics["size"])

    def join_parents(pairs: DataFrame, parents: DataFrame) -> DataFrame:
        return strategy.join(pairs, parents.toDF("a", "parent"), ["a"], "inner")

    min_node = F.least(rank_node("a"), rank_node("parent"))["node"]
    parents = materialise(
        join_parents(min_neighbours.toDF("b", "a"), min_neighbours).select(
            "b", min_node
        )
    )
    for _ in range(2):
        edges = join_parents(edges, parents).select("b", "parent").toDF("a", "b")
    return parents.toDF("a", "parent"), edges


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    """Rebuild ``df`` without the size estimate that a checkpoint inherits from its plan.

    Joins multiply estimates, so over many passes they grow until planning alone takes hours.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
