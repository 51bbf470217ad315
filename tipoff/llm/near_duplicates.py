"""Near-duplicate documents by MinHash with tensored banding.

Documents are sets of five-word shingles. Two small collections of MinHash groups
are computed per document; every pair of a group from the first and a group from
the second is the key of one hash table. So ``tables ** 2`` tables need only
``2 * tables * rows`` hashes. Documents that share a key are candidates, and a link
counts only after its similarity is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.grouping import linked_groups, near_by_sketch
from tipoff.llm.storage import kept, table
from tipoff.llm.text_hashing import distinct, mix, sequence_keys, shingles, slices, words

# With 16 groups of 3 hashes in each collection, two documents of similarity 0.75
# meet in at least one of the 256 tables with probability 0.9997.
TABLES, ROWS = 16, 3
# Candidates are compared by parity sketches first: every shingle flips one of 1024 bits. A shingle that
# only one document has changes one bit at most, so sketches never differ in more bits than the sets do in
# shingles, and a pair whose sketches differ too much cannot be similar enough.
SKETCH_BITS = 10
SKETCH = [f"sketch_{i}" for i in range(2**SKETCH_BITS // 64)]

_multipliers = np.random.default_rng(7).integers(1, 2**63, 2 * TABLES * ROWS, dtype=np.uint64) | np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            w = words(part.column("text"))
            hashes, first = shingles(w)
            some = np.diff(first) > 0
            sizes = np.zeros(len(part), np.int64)
            sketches = np.zeros((len(part), 2**SKETCH_BITS), np.uint8)
            for i in np.flatnonzero(some):
                own = distinct(hashes[first[i] : first[i + 1]])
                sizes[i] = len(own)
                flips = np.bincount((own >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=2**SKETCH_BITS)
                sketches[i] = flips & 1
            lows = np.empty((int(some.sum()), len(_multipliers)), np.uint64)
            for i, m in enumerate(_multipliers if some.any() else []):
                lows[:, i] = np.minimum.reduceat(hashes * m, first[:-1][some])
            groups = np.zeros((len(lows), 2 * TABLES), np.uint64)
            for r in range(ROWS):
                groups = mix(groups + lows[:, r::ROWS])
            groups += np.arange(2 * TABLES, dtype=np.uint64)
            sketches = np.ascontiguousarray(np.packbits(sketches, axis=1)).view(np.int64)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(groups.view(np.int64).ravel()), 2 * TABLES)
            at = np.cumsum(some) - 1
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([k if x else None for k, x in zip(sequence_keys(w), some)], pa.binary()),
                pa.array(sizes),
                keys.cast(pa.list_(pa.int64())).take(pa.array(np.where(some, at, 0), mask=~some)),
                *(pa.array(column) for column in sketches.T.copy()),
            ], ["doc_id", "content", "n_shingles", "groups", *SKETCH])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, first = shingles(words(part.column("text")))
            sets = [distinct(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("content"), pa.array(sets, pa.binary())],
                                             ["content", "shingles"])


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _tables_of(signed: DataFrame) -> DataFrame:
    """Rows ``(key, content)`` of the hash tables, without entries that cannot meet another.

    A document can only meet another in table (i, j) if both its group i and its group j
    occur in other documents. Groups that occur once are dropped first, so only
    documents with something in common are written out to all pairs of groups.
    """
    groups = signed.select("content", F.explode("groups").alias("group"))
    shared = groups.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1").select("group")
    left = groups.join(shared, "group").groupBy("content").agg(F.collect_list("group").alias("shared"))
    both = (signed.join(left, "content").withColumn("first", F.slice("groups", 1, TABLES))
            .withColumn("second", F.slice("groups", TABLES + 1, TABLES))
            .select("content", F.array_intersect("second", "shared").alias("second"),
                    F.explode(F.array_intersect("first", "shared")).alias("group_a")))
    keys = (both.select("content", "group_a", F.explode("second").alias("group_b"))
            .select(F.xxhash64("group_a", "group_b").alias("key"), "content"))
    met = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    return keys.join(met, "key")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    joined = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b"))
    return joined.mapInArrow(_confirmed(percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest doc_id reachable over
    links, its own included) and ``kept`` (whether that is the document itself).

    Documents with the same words are one node of the graph, however many copies there are.

    A text of one to four words is one shingle. Null, empty and blank texts have no
    shingles and stay alone. Rows repeated under one ``doc_id`` have one result each; a null ``doc_id``
    is never a component's name while the component has another.
    """
    signed = kept(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, content binary, n_shingles long, groups array<long>, "
        + ", ".join(f"{c} long" for c in SKETCH)), "signatures")
    contents = signed.filter("n_shingles > 0").groupBy("content").agg(
        *(F.first(c).alias(c) for c in ("groups", "n_shingles", *SKETCH)))
    tables = kept(_tables_of(contents), "tables")

    members = signed.join(tables.select("content").distinct(), "content")
    members = members.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(members, "doc_id")
    sets = kept(texts.select("content", "text").mapInArrow(_shingle_sets, "content binary, shingles binary"), "sets")

    sketches = kept(contents.join(tables.select("content").distinct(), "content")
                    .select("content", F.col("n_shingles").alias("size"), *SKETCH), "sketches")
    roots = linked_groups(tables, sketches, lambda pairs: _links(pairs, sets, percent), near_by_sketch(SKETCH, percent))

    named = signed.join(roots.toDF("content", "root"), "content", "left").withColumn(
        "root", F.coalesce("root", "content"))
    smallest = named.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "root", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(table(spark, folder, "documents"))
