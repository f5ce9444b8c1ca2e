"""Connected components of a graph of links, found by repeated contraction.

Every round points each node to the smallest node it touches, itself included,
follows the pointers to their ends and replaces the links by links between
those ends. At least half of the linked nodes go in any two rounds, and following
doubles its stride with every step, so long chains take few rounds too. All
rounds are joins and aggregates, so neither links nor components ever pass
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.stored import stored


def _ends(pointers: DataFrame) -> DataFrame:
    """``pointers`` (a, low) with ``low`` replaced by the last node on the way down from it."""
    following = pointers.select(F.col("a").alias("low"), F.col("low").alias("next"))
    while True:
        jumped = stored(pointers.join(following, "low").select("a", F.col("next").alias("low"), (F.col("next") != F.col("low")).alias("moved")))
        pointers = jumped.select("a", "low")
        if jumped.where("moved").isEmpty():
            return pointers
        following = pointers.select(F.col("a").alias("low"), F.col("low").alias("next"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); component is its smallest member.

    Links of a node to itself and repeated links change nothing; without
    links the result is empty.
    """
    links = stored(links.select("a", "b"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = stored(nodes.select("node", F.col("node").alias("component")))
    links = links.where("a != b")
    while not links.isEmpty():
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = _ends(stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))))
        links = stored(
            links.join(lowest, "a")
            .select(F.col("low").alias("x"), F.col("b").alias("a"))
            .join(lowest, "a")
            .select(F.col("x").alias("a"), F.col("low").alias("b"))
            .where("a != b")
            .distinct()
        )
        labels = stored(
            labels.join(lowest.withColumnRenamed("a", "component"), "component", "left")
            .select("node", F.coalesce("low", "component").alias("component"))
        )
    return labels
