"""Vectors compressed to a few bytes: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned by Lloyd's rounds in whole numbers, so results are exact whatever the
partitioning. After the first round most entries stand still. A part whose assigned entry did not
move is still nearer to it than to any other that did not move, so it is compared with the moved
entries only, against the distance stored with it; the other parts are compared with all entries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.storage import kept, table

SCALE = 1024
STATE = "vec_id long, label long, x array<int>, entry array<int>, distance array<long>"
LABEL_SHARES = 32


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), kind))


def _distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``x`` from every row of ``book``."""
    peak = max(int(np.abs(x).max(initial=0)), int(np.abs(book).max(initial=0)))
    # Doubles are exact, and much faster, while no sum exceeds 53 bits.
    kind = np.float64 if 4 * peak * peak * x.shape[1] < 1 << 53 else np.int64
    x, book = x.astype(kind), book.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)).astype(np.int64)


def nearest_entries(x: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray,
                    distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``book`` to each row of ``x`` (the first, among equally near) and its squared distance.

    ``entry`` and ``distance`` are those of the round before, and ``moved`` tells which entries changed since.
    """
    entry, distance = entry.copy(), distance.copy()
    rescan, stay = np.flatnonzero(moved[entry]), np.flatnonzero(~moved[entry])
    if len(rescan):
        found = _distances(x[rescan], book)
        entry[rescan] = found.argmin(1)
        distance[rescan] = found.min(1)
    active = np.flatnonzero(moved)
    if len(active) and len(stay):
        found = _distances(x[stay], book[active])
        other, near = active[found.argmin(1)], found.min(1)
        better = (near < distance[stay]) | ((near == distance[stay]) & (other < entry[stay]))
        entry[stay[better]], distance[stay[better]] = other[better], near[better]
    return entry, distance


def _assign(books: list[np.ndarray], moved: list[np.ndarray], bounds: list[int]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, entry, distance = (_matrix(batch.column(c), len(batch)) for c in ("x", "entry", "distance"))
            found = [nearest_entries(x[:, a:b], books[p], moved[p], entry[:, p], distance[:, p])
                     for p, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("x"),
                 _lists(np.stack([e for e, _ in found], 1), pa.int32()),
                 _lists(np.stack([d for _, d in found], 1), pa.int64())],
                ["vec_id", "label", "x", "entry", "distance"])
    return assign


def _sums(sizes: list[int], bounds: list[int]):
    """Per task and used entry: how many parts it has and the sum of each of their components."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((k, b - a), np.int64) for k, a, b in zip(sizes, bounds, bounds[1:])]
        count = [np.zeros(k, np.int64) for k in sizes]
        for batch in batches:
            if not len(batch):
                continue
            x, entry = _matrix(batch.column("x"), len(batch)), _matrix(batch.column("entry"), len(batch))
            for p, (a, b) in enumerate(zip(bounds, bounds[1:])):
                np.add.at(total[p], entry[:, p], x[:, a:b])
                count[p] += np.bincount(entry[:, p], minlength=sizes[p])
        for p, (t, n) in enumerate(zip(total, count)):
            used = np.flatnonzero(n)
            width = t.shape[1]
            yield pa.RecordBatch.from_pydict({
                "part": np.full(len(used) * width, p, np.int32), "entry": np.repeat(used, width).astype(np.int32),
                "place": np.tile(np.arange(width, dtype=np.int32), len(used)), "total": t[used].ravel(),
                "n": np.repeat(n[used], width)})
    return add


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector takes part, with its components as whole numbers."""
    size = vectors.agg(F.mode(F.when(F.size("embedding") > 0, F.size("embedding")), True)).first()[0]
    largest = math.isqrt((1 << 60) // max(1, size or 1)) // SCALE
    components = F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") == F.lit(size)) & F.forall(
        components, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < min(largest, (1 << 31) // SCALE)))
    return vectors.filter(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform(components, lambda v: F.floor(v * SCALE).cast("int")).alias("x"))


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn a codebook per part and replace each part of each vector by its nearest entry.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A component x counts as floor(1024 x). Vectors are
    cut into ``parts`` consecutive parts, equal if their length allows. Each codebook starts as that part of the
    ``entries`` (at most 256) smallest ``vec_id``, and each round moves every used entry to the mean of its parts,
    rounded down.

    Returns a table of ``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error`` (the squared distance
    from the entries), and the codebooks, an array per part with an entry per row.

    Vectors that are null, empty, of another length than most, or hold null, NaN, infinite or such large components
    that squared distances could pass 64 bits, take no part. Rows with the same ``vec_id`` are vectors of their own;
    a null one comes last. Without vectors the table is empty and the codebooks have no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a part's code has two hex digits, so a codebook has 1 to 256 entries")
    whole = _whole_vectors(vectors)
    seeds = whole.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()
    first = np.array([r.x for r in seeds], np.int64).reshape(len(seeds), len(seeds[0].x) if seeds else 0)
    bounds = [first.shape[1] * p // parts for p in range(parts + 1)]
    books = [first[:, a:b] for a, b in zip(bounds, bounds[1:])]
    moved = [np.ones(len(seeds), bool)] * parts
    none = F.array_repeat(F.lit(0), parts)
    state = whole.withColumns({"entry": none, "distance": none.cast("array<long>")})
    for n in range(rounds + 1 if seeds else 0):
        state = kept(state.mapInArrow(_assign(books, moved, bounds), STATE), "vector-codes")
        if n == rounds:
            break
        cells = (state.mapInArrow(_sums([len(b) for b in books], bounds), "part int, entry int, place int, total long, n long")
                 .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        new = [b.copy() for b in books]
        for cell in cells.collect():  # one row per component of the codebooks
            new[cell.part][cell.entry, cell.place] = cell.total // cell.n
        moved = [(a != b).any(1) for a, b in zip(books, new)]
        books = new
    code = F.array_join(F.transform("entry", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda total, d: total + d)
    return state.select("vec_id", "label", code.alias("code"), error.alias("error")), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows with the same label (null labels together)."""
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    # A label may hold a large part of all rows, so each is dealt out as several keys.
    shares = totals.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))))
    dealt = codes.withColumn("share", F.pmod(F.xxhash64("vec_id", "code"), F.lit(LABEL_SHARES)).cast("int"))
    same = dealt["label"].eqNullSafe(shares["label"]) & (dealt["share"] == shares["share"])
    return dealt.join(shares, same).select(*(dealt[c] for c in codes.columns), "label_error")


def codebooks_sha256(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as comma-joined decimals, by part, entry and place within the part."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress the whole ``embeddings`` table to four-byte codes."""
    codes, books = compress_vectors(table(spark, folder, "embeddings"))
    return with_label_error(codes).select("vec_id", "code", "error", "label_error",
                                          F.lit(codebooks_sha256(books)).alias("codebooks_sha256"))
