"""What each filter of a chain removes, in every order in which the chain could run.

Filters overlap: what one removes depends on which ran before it. A document is known by the
set of filters that it fails, so documents are counted once by that set. The sets of filters
already applied form a lattice; applying one more filter is an edge in it. Counting the orders
that reach and leave each set gives the number of orders that pass through an edge, so Shapley
values need one term per edge and not one per order, and each order's steps are edges too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.storage import table
from tipoff.llm.text_hashing import slices

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << i for i in range(5))

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes within a UTF-8 character after its first
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _failed(text: bytes) -> int:
    """Set bits for the filters on a text's own content that it fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = SHORT * (len(words) < 100)
    failed |= REPETITIVE * (100 * len(set(words)) < 80 * len(words))
    failed |= SHOUTING * (100 * capitals > 10 * len(text.translate(None, _CONTINUED)))
    return failed | SYMBOLS * (len(text.translate(None, _SYMBOLS)) < len(text))


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            texts = [t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("part"), pa.array(map(_failed, texts), pa.int32()),
                 pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
                ["doc_id", "part", "failed", "text_key"])


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents, good and toxic ones among them, by ``part`` and the set of filters they fail (``failed``).

    Filters, as bits of ``failed``: under 100 words; under 80 % distinct words; over 10 % capitals
    A to Z; any of ``#$%&*|``; the same text as a document with a smaller ``doc_id``. ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; a document without labels is neither good nor toxic.

    A null text is empty, a null part the empty string. Rows that share both ``doc_id`` and text are
    copies of one another, of which one stands for the original; a null ``doc_id`` is larger than any
    other. A document labelled more than once is good or toxic if one of its labels says so.
    """
    facts = (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
             .mapInArrow(_facts, "doc_id long, part string, failed int, text_key binary"))
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))]
    # Copies of a text are counted before they meet, so a text with very many copies is a few rows.
    groups = (facts.join(known, "doc_id", "left").groupBy("text_key", *kind)
              .agg(F.count("*").alias("docs"), F.min("doc_id").alias("first")))
    rank = F.struct(F.col("first").isNull(), "first", "part", "good", "toxic")
    original = (rank == F.min(rank).over(Window.partitionBy("text_key"))).cast("long")
    counted = groups.withColumn("original", original).select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("original").alias("docs")),
        F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), (F.col("docs") - F.col("original")).alias("docs")))))
    return counted.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), *(F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """Every step from a set of applied filters to one with a filter more: the set, the filter's bit and the number
    of orders of all ``n`` filters that take this step (ways to reach the set times ways on from the next)."""
    full = (1 << n) - 1
    bits = [1 << i for i in range(n)]
    reach, leave = [0] * (full + 1), [0] * (full + 1)
    reach[0] = leave[full] = 1
    for done in range(full + 1):
        for bit in bits:
            if not done & bit:
                reach[done | bit] += reach[done]
    for done in reversed(range(full)):
        leave[done] = sum(leave[done | bit] for bit in bits if not done & bit)
    return [(done, bit, reach[done] * leave[done | bit]) for done in range(full + 1) for bit in bits if not done & bit]


def edge_removals(counts: DataFrame, n: int) -> DataFrame:
    """For each part and lattice edge (``done``, ``bit``), what applying the filter does there; ``shapley`` sums the
    filter's removals over all orders. ``counts`` has a row for every part and set of failed filters that occur."""
    edges = F.array(*(F.struct(F.lit(done).alias("done"), F.lit(bit).alias("bit"), F.lit(orders).cast("long").alias("orders"))
                      for done, bit, orders in lattice_edges(n)))
    failed, done, bit = F.col("failed"), F.col("done"), F.col("bit")
    earlier, fails = failed.bitwiseAND(done) != 0, failed.bitwiseAND(bit) != 0

    def total(condition, value="docs"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    found = counts.select("*", F.inline(edges)).groupBy("part", "done", "bit", "orders").agg(
        total(~earlier & ~fails).alias("kept"),
        total(~earlier & fails).alias("removed"),
        total(earlier & fails).alias("redundant"),
        total(failed == bit).alias("unique_fails"),
        total(~earlier & fails, "good").alias("good_lost"),
        total(~earlier & fails, "toxic").alias("toxic_lost"))
    return found.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit")))


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order of ``filters`` (one letter per bit of ``failed``) step by step, for each part of ``counts``.

    Columns: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing this filter, but removed before), ``unique_fails`` (failing this filter only), ``good_lost`` and
    ``toxic_lost`` (among the removed), ``shapley`` (the filter's removals summed over all orders). The number of
    rows grows with the factorial of the number of filters. Without documents there are no parts and no rows.
    """
    steps = []
    for order in permutations(range(len(filters))):
        done = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[j] for j in order), step, done, 1 << i))
            done |= 1 << i
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, done int, bit int")
    return (edge_removals(counts, len(filters)).join(steps, ["done", "bit"])
            .select("part", "filter_order", "step", *COUNTS, "shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five document filters over the whole ``documents`` table, by language."""
    return audit_filters(failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")))
