"""Connected components of a graph given as a table of links, by alternating star operations.

Each round points every node at the smallest node of its neighbourhood, first
for larger neighbours, then for smaller ones (Kiveris et al., "Connected
Components in MapReduce and Beyond").  Only minima are aggregated, so a node
with very many links costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import stage


def _centres(links: DataFrame) -> DataFrame:
    """For each node a, the smaller of a and its smallest neighbour b."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_centres(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centres = _centres(down)
    moved = down.join(centres, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(centres.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one comparable type; a row links its two
    values.  Self-links and repeated links change nothing; rows with a null are
    ignored.  Returns ``node, root`` for each node with a link to another node.
    """
    links = stage(links.toDF("a", "b").where("a != b"), "links")  # each round reads them several times
    before = None
    while True:
        links = stage(_small_star(_large_star(links)).where("a != b").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
