"""Benchmark passages in training documents, found by the pigeonhole principle and checked by edit distance.

A test item of ``n`` words may occur with up to ``n // 5 - 1`` word edits. It is cut into one
piece more than that, so that in any such occurrence at least one piece of five words is unchanged.
An item of fewer than five words is its own only piece and allows no edit.
Exact hits of pieces name the places to look at, and Myers' bit-parallel algorithm computes
the edit distance there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.storage import table
from tipoff.llm.text_hashing import SHINGLE_WORDS, Words, runs_of_five, slices, words

# Test items are sent to the tasks in blocks of about this size.
BLOCK_BYTES = 16 << 20
FILTER_BITS = 22


def edit_distance(pattern: list[int], text: list[int], anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a part of ``text``, and where that part ends.

    Myers' algorithm: a column of the distance table is two bit vectors of the pattern's length.
    ``anchored``: the part must begin where the text begins. Of equal parts, the first to end counts.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    up, down, score = full, 0, size
    best = (size, 0)
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(horizontal | up)), up & horizontal
        score += bool(more & top) - bool(less & top)
        more, less = (more << 1 | anchored) & full, (less << 1) & full
        up, down = less | (full & ~(vertical | more)), more & vertical
        if score < best[0]:
            best = (score, end)
    return best


@dataclass
class Items:
    """Test items as word hashes, and where each of their pieces belongs, sorted by the piece's hash."""

    ids: list[int | None]
    words: list[list[int]]
    pieces: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    short: dict[int, dict[int, list[int]]]  # items of fewer than five words, by their length and hash

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None]) -> Items:
        w = words(pa.array(texts, pa.string()), punctuation=False)
        runs, _ = runs_of_five(w)
        found = [(int(runs[a + at]), i, at) for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:]))
                 for k in range((b - a) // SHINGLE_WORDS)
                 for at in [k * (b - a) // ((b - a) // SHINGLE_WORDS)]]
        found.sort()
        pieces, item, offset = (np.array([f[k] for f in found], t) for k, t in enumerate(("u8", "i8", "i8")))
        short: dict[int, dict[int, list[int]]] = {}
        for size in range(1, SHINGLE_WORDS):
            whole = runs_of_five(w, size)[0]
            for i in np.flatnonzero(w.counts == size).tolist():
                short.setdefault(size, {}).setdefault(int(whole[w.first[i]]), []).append(i)
        return cls(ids, [w.hash[a:b].tolist() for a, b in zip(w.first[:-1], w.first[1:])], pieces, item, offset, short)

    def short_matches(self, w: Words) -> Iterator[tuple[int, int, int, int]]:
        """The first occurrence of each short item in each text: text, item, first word and end."""
        for size, items in self.short.items():
            runs, whole = runs_of_five(w, size)
            at = np.flatnonzero(whole & np.isin(runs, np.array(list(items), np.uint64)))
            seen = set()
            for doc, place in zip((np.searchsorted(w.first, at, "right") - 1).tolist(), at.tolist()):
                if (doc, key := int(runs[place])) not in seen:
                    seen.add((doc, key))
                    yield from ((doc, item, place, place + size) for item in items[key])

    def places(self, runs: np.ndarray, whole: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Every hit of a piece: position in the text, item and the piece's offset in the item."""
        for at in np.flatnonzero(whole & self._filter()[runs & np.uint64((1 << FILTER_BITS) - 1)]).tolist():
            low, high = np.searchsorted(self.pieces, runs[at], "left"), np.searchsorted(self.pieces, runs[at], "right")
            for k in range(low, high):
                yield at, int(self.item[k]), int(self.offset[k])

    def _filter(self) -> np.ndarray:
        if not hasattr(self, "_seen"):
            self._seen = np.zeros(1 << FILTER_BITS, bool)
            self._seen[self.pieces & np.uint64((1 << FILTER_BITS) - 1)] = True
        return self._seen


def joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ranges as disjoint ranges in order, so that no place is searched twice or left out."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _searcher(items: Items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(part.column("text"), punctuation=False)
                found: dict[tuple[int, int], tuple] = {}
                for doc, item, first, last in items.short_matches(w):
                    found[doc, item] = (0, first, last)
                places: dict[tuple[int, int], set[tuple[int, int]]] = {}
                for at, item, offset in items.places(*runs_of_five(w)):
                    doc = int(np.searchsorted(w.first, at, "right")) - 1
                    size = len(items.words[item])
                    budget = size // SHINGLE_WORDS - 1
                    places.setdefault((doc, item), set()).add((max(int(w.first[doc]), at - offset - budget),
                                                               min(int(w.first[doc + 1]), at - offset + size + budget)))
                for (doc, item), ranges in places.items():
                    pattern = items.words[item]
                    budget = len(pattern) // SHINGLE_WORDS - 1
                    best = budget + 1
                    for start, end in joined(ranges):
                        edits, stop = edit_distance(pattern, w.hash[start:end].tolist())
                        if edits < best:
                            # The occurrence has at most ``budget`` words more than the item.
                            low = max(start, start + stop - len(pattern) - budget)
                            back = edit_distance(pattern[::-1], w.hash[low : start + stop][::-1].tolist(), True)[1]
                            best, found[doc, item] = edits, (edits, start + stop - back, start + stop)
                        if best == 0:
                            break
                texts = part.column("text")
                rows = [(part.column("doc_id")[doc].as_py(), items.ids[item], edits,
                         first - int(w.first[doc]), last - int(w.first[doc]),
                         texts[doc].as_py().encode()[w.start[first] - w.text_start[doc]:
                                                     w.end[last - 1] - w.text_start[doc]].decode())
                        for (doc, item), (edits, first, last) in found.items()]
                names = ["doc_id", "item_id", "edits", "first_word", "end_word", "passage"]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)
    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the test items of ``benchmark`` (``item_id``, ``text``) that occur in ``docs`` (``doc_id``, ``text``).

    Returns one row per document and item that occurs in it: ``doc_id``, ``item_id``, ``edits`` (word edits between
    the item and its best occurrence), ``first_word`` and ``end_word`` (place among the document's words, counted
    from 0, end exclusive) and ``passage`` (the text there). Case, white space and ASCII punctuation do not count.

    Documents are read once and never shuffled; the items go to the tasks in blocks of bounded size.
    Items of fewer than five words match word for word only; null and empty texts match nothing. Repeated items and documents match
    each on their own. Null ids are returned as they are, and other columns are ignored.
    """
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // BLOCK_BYTES
    result = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = docs.select("doc_id", "text").mapInArrow(
            _searcher(Items.of([r.item_id for r in rows], [r.text for r in rows])),
            "doc_id long, item_id long, edits int, first_word int, end_word int, passage string")
        result = found if result is None else result.union(found)
    return result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items of the ``benchmark`` table found in the whole ``documents`` table."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
