"""Mixing sources by temperature.

Each source's share of all tokens is raised to an exponent and normalised: 1 keeps the natural mix, 0 weighs all
sources the same. The exponent is found by bisection, so that the mix reaches a target entropy or repeats no source
more often than allowed. The weights are then realised as whole documents: every source gives its documents
in passes, each pass in another random order of blocks, until the source's token budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.storage import kept, table

# Tokens in a block: what one step of a pass orders and takes together.
BLOCK_TOKENS = 200_000
MOST_EXPONENT = 64.0


def tempered(shares: dict, exponent: float) -> dict:
    """Normalised weights after raising the shares to ``exponent``."""
    largest = max(shares.values(), default=1)
    raised = {k: (v / largest) ** exponent for k, v in shares.items() if v > 0}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def entropy(weights: dict) -> float:
    """Entropy of the weights in nats."""
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def repeats(shares: dict, weights: dict) -> dict:
    """How often each source is read when the source that is read least is read exactly once."""
    least = min(weights[k] / shares[k] for k in weights)
    return {k: weights[k] / shares[k] / least for k in weights}


def find_exponent(shares: dict, target_entropy: float | None = None, most_repeats: float | None = None) -> float:
    """Smallest exponent from 0 on within the limits: entropy at most ``target_entropy``, no source read
    more than ``most_repeats`` times. Above 1, large sources weigh more than their share.

    Raises ``ValueError`` if no exponent is within the limits: the entropy can't fall below that of equal largest
    sources, and above 1 it falls only by reading large sources more often.
    """
    def fits(exponent: float) -> bool:
        weights = tempered(shares, exponent)
        return target_entropy is None or entropy(weights) <= target_entropy

    def rare(exponent: float) -> bool:
        return most_repeats is None or max(repeats(shares, tempered(shares, exponent)).values()) <= most_repeats

    def smallest(ok, low: float, high: float) -> float:
        if ok(low):
            return low
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if ok(middle) else (middle, high)
        return high

    if not shares:
        return 0.0
    # Entropy falls with the exponent. Repeats fall up to 1, where every source is read once, and grow after it.
    highest = 1.0
    while not fits(highest) and highest < MOST_EXPONENT:
        highest *= 2
    if not fits(highest):
        raise ValueError(f"no weights by temperature have an entropy of {target_entropy} or less")
    found = smallest(fits, 0.0, highest)
    if found < 1:
        found = max(found, smallest(rare, 0.0, 1.0))
    if not rare(found):
        raise ValueError(f"an entropy of {target_entropy} needs sources read more than {most_repeats} times")
    return found


def mix_sources(docs: DataFrame, target_entropy: float | None = None, most_repeats: float | None = 2.0,
                seed: int = 11) -> DataFrame:
    """Repeat documents so that each source has its tempered share of the tokens.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; tokens are counted as runs between white space. The
    result has the columns of ``docs`` and ``mix_pass`` (0 for the first time a document is read) and ``mix_order``
    (sort by it to read the mix in its random order). No document is left out: the source with the lowest
    weight for its size is read once, all others once or more, and the last pass of a source stops with the
    block, and in it the document, at which its budget is spent.

    Documents without source are one source of their own. Null and empty texts count no tokens and are read
    once. Columns of ``docs`` named ``mix_pass`` or ``mix_order`` are replaced.
    """
    docs = docs.drop("mix_pass", "mix_order")
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    # One small row per document; texts stay in the input.
    sized = kept(docs.select("doc_id", name.alias("name"), tokens.alias("tokens"),
                             F.xxhash64("doc_id", "text").alias("_text_key")), "sizes")
    totals = {r.name: r.tokens for r in sized.groupBy("name").agg(F.sum("tokens").alias("tokens")).collect()}
    everything = sum(totals.values())
    shares = {k: v / everything for k, v in totals.items() if v}
    weights = tempered(shares, find_exponent(shares, target_entropy, most_repeats))
    times = repeats(shares, weights) if weights else {}
    return _realise(docs, sized, totals, times, seed)


def _realise(docs: DataFrame, sized: DataFrame, totals: dict, times: dict, seed: int) -> DataFrame:
    spark = docs.sparkSession
    plan = [(k, max(1, math.ceil(v / BLOCK_TOKENS)), float(times.get(k, 1.0)), int(v)) for k, v in totals.items()]
    plan = spark.createDataFrame(plan, "name string, n_blocks long, times double, total long")
    blocked = (sized.join(F.broadcast(plan), "name")
               .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "_text_key"), F.col("n_blocks"))))
    blocks = blocked.groupBy("name", "block").agg(F.sum("tokens").alias("size"), F.first("times").alias("times"),
                                                  F.first("total").alias("total"))
    # A block's place in the last, partial pass; blocks are few, some hundred thousand tokens each.
    before = Window.partitionBy("name").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .withColumn("budget", (F.col("times") - F.floor("times")) * F.col("total") - F.col("before"))
              .select("name", "block", "size", "budget"))
    inside = Window.partitionBy("name", "block").orderBy(F.xxhash64(F.lit(seed + 2), "_text_key"), "_text_key")
    placed = (blocked.join(blocks, ["name", "block"])
              .withColumn("upto", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("passes", F.when(F.col("tokens") == 0, 1).otherwise(
                  F.floor("times") + (F.col("upto") <= F.col("budget")).cast("long")).cast("int")))
    reads = placed.groupBy("_text_key").agg(F.max("passes").alias("passes"), F.first("block").alias("block"))
    order = F.xxhash64(F.lit(seed), "source", "block", "mix_pass")
    return (docs.withColumn("_text_key", F.xxhash64("doc_id", "text")).join(reads, "_text_key")
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
            .withColumn("mix_order", F.struct(order.alias("block"),
                                              F.xxhash64(F.lit(seed), "_text_key", "mix_pass").alias("document")))
            .select(*docs.columns, "mix_pass", "mix_order"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed by source; small sources are read up to twice."""
    return mix_sources(table(spark, folder, "documents"))
