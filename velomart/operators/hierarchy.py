"""Parent-child hierarchies: ancestor closure by iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.session import enable_checkpoints


def ancestor_closure(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """All (node, ancestor, distance) pairs of a forest given as (node, parent) rows; roots have parent NULL.

    Each round doubles the reach: paths of exactly the greatest length so far are extended
    by every path found so far, so a tree of any depth takes as many rounds as the logarithm
    of its depth, and the output size is the sum of depths (not all pairs).  Every round is
    checkpointed to the shared folder.  A node that reaches itself lies on a cycle, which
    raises a ValueError.
    """
    enable_checkpoints(parents.sparkSession)
    closure = (parents.filter(F.col(parent).isNotNull())
               .select(F.col(node).alias("node"), F.col(parent).alias("ancestor"), F.lit(1).alias("distance"))
               .distinct().checkpoint(eager=True))
    reach = 1
    while True:
        looped = closure.filter("node = ancestor").first()
        if looped:
            raise ValueError(f"the hierarchy has a cycle through {looped['node']!r}")
        longest = closure.filter(F.col("distance") == reach).select("node", F.col("ancestor").alias("via"))
        further = closure.select(F.col("node").alias("via"), "ancestor", (F.col("distance") + reach).alias("distance"))
        step = longest.join(further, "via").select("node", "ancestor", "distance").checkpoint(eager=True)
        if step.isEmpty():
            return closure
        closure = closure.unionByName(step)
        reach *= 2


def reachable_ancestors(nodes: DataFrame, parents: DataFrame, node: str, parent: str) -> DataFrame:
    """All different (node, ancestor) pairs, each node being its own ancestor as well; circles are allowed.

    Every round joins the paths found so far end to end, which doubles their length, until no
    new pair turns up.
    """
    enable_checkpoints(nodes.sparkSession)
    pairs = (parents.select(F.col(node).alias("node"), F.col(parent).alias("ancestor"))
             .unionByName(nodes.select(F.col(node).alias("node"), F.col(node).alias("ancestor"))).distinct().checkpoint(eager=True))
    found, before = pairs.count(), -1
    while found != before:
        onward = pairs.select(F.col("node").alias("via"), F.col("ancestor").alias("next"))
        pairs = (pairs.join(onward, pairs["ancestor"] == onward["via"]).select("node", F.col("next").alias("ancestor"))
                 .distinct().checkpoint(eager=True))
        found, before = pairs.count(), found
    return pairs
