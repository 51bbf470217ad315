"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode a corpus.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept and the folder of the
other input tables, and returns documents with the same columns; the last returns a digest of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.decontamination import benchmark_matches
from tipoff.llm.mixing import mix_sources
from tipoff.llm.near_duplicates import near_duplicates
from tipoff.llm.storage import kept, table
from tipoff.llm.token_files import encode_documents
from tipoff.llm.toxicity import fit_toxicity, held_out, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts stay."""
    model = fit_toxicity(docs, table(spark, folder, "labels").filter(~held_out()))
    own = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")}  # a column may be named score
    scored = score_toxicity(docs.withColumnsRenamed(own), model).filter("score < 0.5")
    return scored.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id. Texts without words all stay."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark.

    An item of fewer than five words turns up in clean documents by chance, and is no reason to drop one.
    """
    leaks = benchmark_matches(docs, table(spark, folder, "benchmark")).filter("end_word - first_word >= 5").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources up to twice, so that large sources weigh less. Every document stays."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in random order and return each document's place, length and checksum in them.

    A repeated document has a row for each time it was written. A null text is an empty document.
    """
    return encode_documents(docs, shuffle_seed=17)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
