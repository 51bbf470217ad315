"""Linking similar items that share keys of hash tables, without comparing all pairs of a large bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.components import components
from tipoff.llm.storage import kept


# Members of a bucket's largest component that each member outside it meets before all others.
LEADERS = 16


def near_by_sketch(columns: list[str], percent: int) -> Column:
    """Whether the sets of rows ``x`` and ``y`` can have a Jaccard similarity of ``percent``, by their parity sketches.

    Every element of a set flips one bit of its sketch, kept in ``columns`` of 64 bits. So sketches never differ in more
    bits than the sets do in elements, and no pair that is similar enough is ruled out. ``size`` is the size of a set.
    """
    apart = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in columns)
    return apart * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.content", "y.content").alias("a"),
                         F.greatest("x.content", "y.content").alias("b")).distinct()


def linked_groups(tables: DataFrame, facts: DataFrame, confirm: Callable[[DataFrame], DataFrame], near: Column) -> DataFrame:
    """Group the items of hash tables: rows ``(node, root)`` for every item with a link.

    ``tables`` has ``key`` and ``content``. ``facts`` has a row per ``content`` with the columns that ``near``, a
    condition on rows ``x`` and ``y``, uses to rule pairs out early; they join distinct pairs, not every entry of the tables.
    ``confirm`` gets pairs ``(a, b)`` and returns those that are similar.

    Each bucket first links its members to one of them. Members that are still in another component than most of
    their bucket then meet several members of that component, and those left after that are compared with the whole
    bucket. So a large group of near copies costs few comparisons, and every pair that shares a key and is not joined
    yet is compared.
    """
    # Sixteen orders of preference over the tables, so that a member whose link to one leader fails meets others.
    leader = F.min_by("content", F.xxhash64("content", F.pmod("key", F.lit(16))))
    leaders = tables.groupBy("key").agg(leader.alias("content"))
    same_key = F.col("x.key") == F.col("y.key")
    pairs = _pairs(tables.alias("x").join(leaders.alias("y"), same_key & (F.col("x.content") != F.col("y.content"))))
    likely = (pairs.join(facts.alias("x"), F.col("a") == F.col("x.content"))
              .join(facts.alias("y"), F.col("b") == F.col("y.content")).filter(near).select("a", "b"))
    links = kept(confirm(likely), "links")
    roots = components(links)

    rooted = _mixed(tables, roots, facts)
    others = [c for c in rooted.columns if c not in ("key", "most")]
    slot = F.pmod(F.xxhash64("key", "content"), F.lit(LEADERS))
    leaders = (rooted.filter("root = most").groupBy("key", slot.alias("slot"))
               .agg(F.min_by(F.struct(*others), F.xxhash64("content")).alias("leader")).select("key", "leader.*"))
    strays = rooted.filter("root <> most").alias("x")
    more = kept(confirm(_pairs(strays.join(leaders.alias("y"), same_key & near))), "links")
    if not more.isEmpty():
        links = kept(links.union(more), "links")
        roots = components(links)
        rooted = _mixed(tables, roots, facts)

    once = (F.col("y.root") == F.col("y.most")) | (F.col("x.content") < F.col("y.content"))
    across = rooted.filter("root <> most").alias("x").join(
        rooted.alias("y"), same_key & (F.col("x.root") != F.col("y.root")) & once & near)
    more = kept(confirm(_pairs(across)), "links")
    return roots if more.isEmpty() else components(links.union(more))


def _mixed(tables: DataFrame, roots: DataFrame, facts: DataFrame) -> DataFrame:
    """The rows of buckets with several components and their ``facts``, with each row's ``root`` and the bucket's most
    frequent one.

    An item has a row in many buckets but its facts are joined and written once, with the list of its buckets.
    """
    rooted = (tables.join(roots.toDF("content", "root"), "content", "left")
              .withColumn("root", F.coalesce("root", "content")))
    mixed = (rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                       F.mode("root").alias("most")).filter("low <> high").select("key", "most"))
    items = (rooted.join(mixed, "key").groupBy("content", "root")
             .agg(F.collect_list(F.struct("key", "most")).alias("buckets")).join(facts, "content"))
    return kept(items, "mixed").select("*", F.inline("buckets")).drop("buckets")
