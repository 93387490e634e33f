"""Identity resolution: connected components over shared match keys, and golden records per cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions import is_blank
from velomart.session import enable_checkpoints


def _state(edges: DataFrame) -> tuple:
    """Size and order-free checksum of an edge list, to see when a round changed nothing."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges point from larger to smaller."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    siblings = edges.join(smallest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return siblings.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of a list of links: (node, component), component being its smallest node.

    Rounds of large-star and small-star contraction run until nothing changes, however
    long the chains are: every node ends up linked to the smallest node it can reach, and
    the number of rounds grows with the logarithm of a chain's length.  A node with many
    links is only aggregated and joined, never gathered.  Each round is checkpointed to
    the shared folder, which bounds the lineage.  Links with a NULL end and links of a node
    to itself are ignored, so nodes without any other link are not in the result.
    """
    enable_checkpoints(links.sparkSession)
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint(eager=True))
    before = _state(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label each node with the smallest node id reachable through shared keys.

    ``edges`` links nodes to match keys (node, key); two nodes sharing a key are linked,
    transitively.  Each key links its nodes to the smallest of them, so no pairs of nodes
    are generated and a key shared by a third of all nodes costs one link per node.
    """
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    links = e.join(e.groupBy("k").agg(F.min("n").alias("first")), "k")
    found = linked_components(links, "n", "first").withColumnRenamed("node", "n")
    return (nodes.select(F.col(node).alias("n")).distinct().join(found, "n", "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("cluster_id")))


def first_present(value: str, order: Column) -> Column:
    """Aggregate: the value of the first row (greatest ``order``) whose value is neither NULL nor blank."""
    v = F.col(value)
    return F.max_by(v, F.when(~is_blank(v.cast("string")), order))


def golden_records(df: DataFrame, cluster: str, order: Column, survivor_key: str, attributes) -> DataFrame:
    """One record per cluster: the first account under ``order`` survives, gaps filled from the others.

    Each attribute takes the first non-blank value in that order; an aggregate, so a
    large cluster is reduced map-side rather than gathered in one task.
    """
    return df.groupBy(cluster).agg(
        F.max_by(F.col(survivor_key), order).alias("survivor_id"),
        F.count(F.lit(1)).alias("account_count"),
        *[first_present(a, order).alias(a) for a in attributes])
