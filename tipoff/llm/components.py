"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.storage import kept


def components(links: DataFrame) -> DataFrame:
    """Union-find over links ``(a, b)``: returns ``(node, root)`` with one root per component.

    Each round points every node at the neighbour with the smallest hash (itself,
    if none is smaller), moves the links to those parents and drops links inside one
    parent. Hashes put local minima everywhere, so that even a long chain shrinks by a
    constant factor a round. Parents are then followed through all rounds. Links and
    parents stay in tables; only the number of remaining links reaches the driver.
    """
    links = kept(links.filter("a <> b").select("a", "b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(
            F.min_by("b", F.struct(F.xxhash64("b"), "b")).alias("next"))
        smaller = F.struct(F.xxhash64("next"), "next") < F.struct(F.xxhash64("node"), "node")
        parents = kept(nearest.select("node", F.when(smaller, F.col("next")).otherwise(F.col("node")).alias("root")),
                       "parents")
        rounds.append(parents)
        moved = (links.join(parents.toDF("a", "root_a"), "a").join(parents.toDF("b", "root_b"), "b")
                 .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")))
        links = kept(moved.filter("a <> b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[0]
    for parents in rounds[1:]:
        roots = (roots.join(parents.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return kept(roots, "roots")
