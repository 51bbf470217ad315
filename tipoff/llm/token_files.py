"""Documents encoded to flat token-id files with 64-bit document offsets.

A corpus is a folder of parts. Part files hold nothing but numbers:

- ``<part>.tokens``: the token ids of all its documents, one after another, as little-endian
  unsigned integers (2 bytes each if the vocabulary fits, else 4);
- ``<part>.offsets``: unsigned 64-bit positions in the part at which each document begins, and its end;
- ``<part>.docs``: signed 64-bit document ids (the smallest value stands for null).

The parts table names the files and gives each part's base, the number of tokens in
all parts before it, so that any document's place in the corpus is base plus offset.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.storage import kept, table
from tipoff.llm.text_hashing import slices
from tipoff.session import fresh_dir

NULL_ID = np.iinfo(np.int64).min
CACHED_WORDS = 1_000_000
VOCABULARY = "word_bpe_49k.json"
END_ID = 1


# Byte-level models spell each byte as one character: itself where it is printable in Latin-1, else one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordIds(dict):
    """Token ids, as bytes, of every run of characters between white space met so far.

    For tokenizers that drop white space, lower letters and end words at punctuation. A text's
    ids are then those of its runs in turn, and each run is encoded once. Most runs are a word,
    which goes straight to the model, or a known word and a full stop or comma.
    """

    def __init__(self, tokenizer_file: str, kind: np.dtype):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.kind = kind

    def __missing__(self, run: bytes) -> bytes:
        if len(run) > 2 and run[-1] in b".," and run[-2:-1].isalnum():
            ids = self[run[:-1]] + self[run[-1:]]
        else:
            text = run.decode()
            if LATIN_WORD.fullmatch(text):
                spelled = text.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
                found = [token.id for token in self.model.tokenize(spelled)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, self.kind).tobytes()
        self[run] = ids
        return ids


_known: dict[tuple, WordIds] = {}


def _id_type(tokenizer_file: str) -> np.dtype:
    from tokenizers import Tokenizer

    return np.dtype("<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4")


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system (local files are memory-mapped) and its path there."""
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def _writer(folder: str, tokenizer_file: str, kind: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        key = (tokenizer_file, kind)
        part = TaskContext.get().partitionId()
        # A task that runs again writes new files; the parts table names those of the attempt that counts.
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        end = np.array([end_id], kind).tobytes()
        doc_ids, sizes = [], []
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                for rows in slices(batch, "text"):
                    ids = _known.get(key)
                    if ids is None or len(ids) > CACHED_WORDS:
                        ids = _known[key] = WordIds(tokenizer_file, np.dtype(kind))
                    for text in rows.column("text").cast(pa.binary()).to_pylist():
                        encoded = b"".join(map(ids.__getitem__, (text or b"").split())) + end
                        out.write(encoded)
                        sizes.append(len(encoded) // np.dtype(kind).itemsize)
                    doc_ids.append(rows.column("doc_id").fill_null(int(NULL_ID)).to_numpy())
        if not sizes:
            system.delete_file(f"{path}/{name}.tokens")
            return
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<u8")
        for suffix, values in (("offsets", offsets), ("docs", np.concatenate(doc_ids).astype("<i8"))):
            with system.open_output_stream(f"{path}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_docs": [len(sizes)],
                                          "n_tokens": [int(offsets[-1])]},
                                         pa.schema([("part", pa.int32()), ("name", pa.string()),
                                                    ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))
    return write


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                      shuffle_seed: int | None = None) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into token files under ``folder``, in ascending order of ``doc_id``.

    With ``shuffle_seed`` documents come in a random order instead, so that copies of one stand far apart.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that every executor can read; ``end_id`` is appended to
    each document. Returns the parts table: ``part``, ``name``, ``n_docs``, ``n_tokens``, ``base``, ``kind``.

    A null or empty text is a document of just the end id. A null ``doc_id`` comes first. Rows with the same
    ``doc_id`` are documents of their own, ordered by a hash of their texts. Other columns are ignored. An
    empty table gives no parts.
    """
    kind = _id_type(tokenizer_file).str
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select("doc_id", "text")
    if shuffle_seed is not None:
        # A row's place in the stored table tells copies apart, and is the same when a task runs again.
        rows = rows.withColumn("place", F.xxhash64(F.lit(shuffle_seed), "doc_id", F.monotonically_increasing_id()))
        order = ["place", *order]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = kept(rows.mapInArrow(_writer(folder, tokenizer_file, kind, end_id),
                                 "part int, name string, n_docs long, n_tokens long"), "parts")
    # One row per file: the running sum of their sizes is small however large the corpus is.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("*", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"),
                        F.lit(kind).alias("kind"))


def _reader(folder: str):
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _opened(folder)
        for part in (p for frame in frames for p in frame.itertuples()):
            load = {s: system.open_input_file(f"{path}/{part.name}.{s}") for s in ("tokens", "offsets", "docs")}
            offsets = np.frombuffer(load["offsets"].read_buffer(), "<u8").astype(np.int64)
            doc_ids = np.frombuffer(load["docs"].read_buffer(), "<i8")
            width = np.dtype(part.kind).itemsize
            for at in range(0, len(doc_ids), 1000):
                bounds = offsets[at : at + 1001]
                load["tokens"].seek(int(bounds[0]) * width)
                ids = np.frombuffer(load["tokens"].read_buffer(int(bounds[-1] - bounds[0]) * width), part.kind)
                inside = bounds - bounds[0]
                yield pd.DataFrame({
                    "doc_id": pd.array(doc_ids[at : at + 1000], "Int64").copy(),
                    "start": part.base + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": [ids[a:b] for a, b in zip(inside[:-1], inside[1:])],
                })
    return read


def _digests(folder: str):
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _reader(folder)(frames):
            rows["ids_crc32"] = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in rows.pop("ids")]
            rows["doc_id"] = rows["doc_id"].mask(rows["doc_id"] == NULL_ID)
            yield rows
    return digest


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Read documents back from token files: ``doc_id``, ``start``, ``n_tokens``, ``ids``."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _reader(folder)(frames):
            rows["doc_id"] = rows["doc_id"].mask(rows["doc_id"] == NULL_ID)
            yield rows
    return _one_task_each(parts).mapInPandas(read, "doc_id long, start long, n_tokens long, ids array<long>")


def document_digests(parts: DataFrame, folder: str) -> DataFrame:
    """Read token files and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of each
    document's ids as little-endian unsigned 32-bit integers."""
    return _one_task_each(parts).mapInPandas(_digests(folder),
                                             "doc_id long, start long, n_tokens long, ids_crc32 long")


def _one_task_each(parts: DataFrame) -> DataFrame:
    """Deal the parts out to tasks, so that files are read side by side."""
    return parts.repartition(max(1, parts.sparkSession.sparkContext.defaultParallelism), "part")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = END_ID,
                     shuffle_seed: int | None = None) -> DataFrame:
    """Write ``docs`` to token files in the shared folder and return each document's digest, read from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    folder = fresh_dir(docs.sparkSession, "tokens")
    return document_digests(write_token_files(docs, tokenizer_file, folder, end_id, shuffle_seed), folder)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the whole ``documents`` table to token files and digest what they hold."""
    return encode_documents(table(spark, folder, "documents"))
