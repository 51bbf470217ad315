"""Spans of sensitive text: their written form, digest and the texts that models learn from."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tipoff.llm.text_hashing import slices

Span = tuple[str, int, int]


def written(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span by start, then by the order of ``kinds``, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def span_table(docs: DataFrame, base: Callable[[str], list[Span]], added: Callable[[list[tuple]], list[list[Span]]],
               kinds: tuple[str, ...]) -> DataFrame:
    """Find spans in every whole text: ``doc_id``, ``n_<kind>`` of the base kinds, ``base_sha256``, ``spans``.

    ``base`` finds the rules' spans of a text; ``added`` gets ``(text, base spans)`` of many texts and returns
    what a model adds to each. Rows come back one for one; a null text is an empty one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                found = [base(t) for t in texts]
                more = added(list(zip(texts, found)))
                digests = [hashlib.sha256(written(f, kinds).encode()).hexdigest() for f in found]
                counts = [pa.array([sum(s[0] == k for s in f) for f in found], pa.int64()) for k in kinds]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array(digests, pa.string()),
                     pa.array([written(f + m, kinds) for f, m in zip(found, more)], pa.string())],
                    ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"])

    columns = ", ".join(f"n_{k} long" for k in kinds)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, {columns}, base_sha256 string, spans string")


def text_table(texts: DataFrame | list[str]) -> DataFrame:
    """A table of texts as it is; a list of texts as a table with their positions as ``doc_id``."""
    if isinstance(texts, DataFrame):
        return texts
    return SparkSession.builder.getOrCreate().createDataFrame(list(enumerate(texts)), "doc_id long, text string")
