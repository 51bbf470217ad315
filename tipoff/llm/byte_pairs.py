"""Byte-level BPE token ids of documents, and back.

Texts are split into pieces, and all new pieces of a stretch of the corpus are encoded together:
an index leads from each possible merge to the places where it applies, and merges are replayed
in rank order over all pieces at once, looking again only at the neighbours of what was merged.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.storage import table
from tipoff.llm.text_hashing import slices

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Contractions, then words, numbers and other signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH_BYTES = 4 << 20
DECODED_ROWS = 256
CACHED_BYTES = 8 << 20


@lru_cache(2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks (also their ids) from a file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def newer_characters() -> tuple[frozenset[str], dict[int, str]]:
    """Letters and digits of a later Unicode version than the tiktoken library's, which takes them for other signs;
    and a translation that puts such a sign in the place of each while splitting."""
    import tiktoken

    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    doubtful = [c for c in regex.findall(r"[\p{L}\p{N}]", characters) if unicodedata.category(c) == "Cn"]
    ranks = {bytes([b]): b for b in range(256)} | {f"{c}.".encode(): 256 + i for i, c in enumerate(doubtful)}
    # A doubtful character and a full stop are one piece, and so one token, unless it is a letter or digit.
    probe = tiktoken.Encoding("probe", pat_str=r"[\p{L}\p{N}]|[^\p{L}\p{N}]+", mergeable_ranks=ranks, special_tokens={})
    newer = frozenset(c for c in doubtful if len(probe.encode_ordinary(f"{c}.")) == 1)
    return newer, {ord(c): "\ue000" for c in newer}


def split_pieces(text: str, pattern: regex.Pattern) -> list[str]:
    newer, signs = newer_characters()
    if text.isascii() or newer.isdisjoint(text):
        return pattern.findall(text)
    return [text[m.start() : m.end()] for m in pattern.finditer(text.translate(signs))]


def replay_merges(pieces: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Each piece's token ids as little-endian unsigned 32-bit integers.

    In every piece the merge of lowest rank comes first, and of equal ones the leftmost.
    """
    text = b"".join(pieces)
    size = len(text)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
    first = bytearray(size + 1)  # 1 where a piece begins, and at the end
    for at in starts.tolist():
        first[at] = 1
    end = list(range(1, size + 1))  # where the token beginning at each byte ends; 0 where none begins
    before = list(range(-1, size))  # where the token before begins

    # The index: for each rank, the beginnings of neighbours that merge to its token.
    data = np.frombuffer(text, np.uint8).astype(np.int64)
    pair_rank = np.full(1 << 16, -1, np.int64)
    width = {}
    for token, rank in ranks.items():
        width[rank] = len(token)
        if len(token) == 2:
            pair_rank[token[0] << 8 | token[1]] = rank
    found = pair_rank[data[:-1] << 8 | data[1:]] if size > 1 else np.zeros(0, np.int64)
    apply = np.flatnonzero((found >= 0) & (np.frombuffer(first, np.uint8)[1:size] == 0)) if size > 1 else found
    order = apply[np.argsort(found[apply], kind="stable")]
    cuts = np.flatnonzero(np.diff(found[order])) + 1
    places = {int(found[at[0]]): at.tolist() for at in np.split(order, cuts) if len(at)}
    waiting = list(places)
    heapify(waiting)

    find = ranks.get

    def note(rank: int, start: int) -> None:
        if rank in places:
            places[rank].append(start)
        else:
            places[rank] = [start]
            heappush(waiting, rank)

    while waiting:
        rank = heappop(waiting)
        todo = sorted(places.pop(rank, ()))
        length = width[rank]
        for i, a in enumerate(todo):
            b = end[a]
            if not b or first[b] or end[b] - a != length:
                continue  # merged otherwise since it was noted
            c = end[b]
            end[a], end[b] = c, 0
            lower = False
            if not first[c]:
                before[c] = a
                new = find(text[a : end[c]])
                if new is not None:
                    note(new, a)
                    lower = new < rank
            if not first[a]:
                new = find(text[before[a] : c])
                if new is not None:
                    note(new, before[a])
                    lower |= new < rank
            if lower:  # the rest of this rank waits for a merge that now comes before it
                places.setdefault(rank, []).extend(todo[i + 1 :])
                heappush(waiting, rank)
                break

    begins = np.flatnonzero(end)
    ids = np.fromiter((ranks[text[a : end[a]]] for a in begins.tolist()), "<u4", len(begins)).tobytes()
    cut = (4 * np.searchsorted(begins, starts)).tolist()
    return [ids[a:b] for a, b in zip(cut, cut[1:])]


class PieceIds(dict):
    """Token ids, as bytes, of the pieces met so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.bytes = 0

    def learn(self, pieces: set[str]) -> None:
        """Add the ids of ``pieces``; a piece that is a token needs no merges."""
        if self.bytes > CACHED_BYTES:
            self.clear()
            self.bytes = 0
        new = [(p, p.encode()) for p in pieces if p not in self]
        self.bytes += sum(len(b) for _, b in new)
        merged = [(p, b) for p, b in new if b not in self.ranks]
        self.update((p, self.ranks[b].to_bytes(4, "little")) for p, b in new if b in self.ranks)
        self.update(zip((p for p, _ in merged), replay_merges([b for _, b in merged], self.ranks)))


def _encoder(rank_file: str, pattern: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceIds(read_ranks(rank_file))
        split = regex.compile(pattern)
        for batch in batches:
            for rows in slices(batch, "text", STRETCH_BYTES):
                texts = [split_pieces(t or "", split) for t in rows.column("text").to_pylist()]
                known.learn(set().union(*texts))
                ids = [b"".join(map(known.__getitem__, pieces)) for pieces in texts]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return encode


def _decoder(rank_file: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                rows = batch.slice(at, DECODED_ROWS)
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                         for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])
    return decode


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode ``text`` to ``ids``: token ids as little-endian unsigned 32-bit integers, one after another.

    ``rank_file`` is a path that every executor can read. A null or empty text has no ids. Every row is encoded,
    repeated ones too; columns other than ``doc_id`` are left out.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoder(rank_file, pattern), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens in ``ids`` stand for; null ids are none."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(rank_file), "doc_id long, ids binary, decoded binary")


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table, and digest the ids and the decoded bytes."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = decode_ids(encode_texts(table(spark, folder, "documents"), rank_file), rank_file)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
