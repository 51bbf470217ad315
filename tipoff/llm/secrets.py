"""Secrets in texts: strict rules, and a character convolutional network over every candidate.

Rules find assignments to names like ``password``, access keys and long hexadecimal runs. Any other long run of key
characters with a digit is a candidate. The network reads the candidate with its surroundings, is trained on all
candidates of the table, those that the rules find and others, and adds candidates above a threshold that keeps a set
recall on held-out findings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.spans import Span, span_table, text_table
from tipoff.llm.storage import kept, table

BASE_KINDS = ("assign", "access", "hex")
RECALL = 0.98
# About how many candidates one task trains on; the networks of all tasks are averaged after each of the rounds.
TASK_CANDIDATES, ROUNDS, ROUND_EPOCHS = 10_000, 4, 3

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Shorter runs end before they are 16 long, so whole runs are found as by ``[0-9a-f]+``.
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{12,}")

# What the network sees of a character: its class, or itself where it carries meaning.
CONTEXT, WIDTH, STEP = 16, 56, 20
SIGNS = "=:\"' +/_.-@"
CLASSES = len(SIGNS) + 7


def base_spans(text: str) -> list[Span]:
    """Spans by the strict rules, leftmost and not overlapping within a kind."""
    found = []
    if ("=" in text or ":" in text) and any(name in text.lower() for name in ASSIGN_NAMES):
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _character_class(c: str) -> int:
    if c in SIGNS:
        return 1 + SIGNS.index(c)
    own = "0" <= c <= "9", "a" <= c <= "f", "g" <= c <= "z", "A" <= c <= "Z", c.isalpha()
    return len(SIGNS) + 1 + (own.index(True) if True in own else 5)


def seen(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a whole candidate and its surroundings, padded with 0 to whole windows."""
    low, high = start - CONTEXT, end + 4
    count = 1 + max(0, -(-(high - low - WIDTH) // STEP))
    part, out = text[max(0, low) : high], np.zeros(WIDTH + (count - 1) * STEP, np.uint8)
    at = max(0, -low)
    out[at : at + len(part)] = [_character_class(c) for c in part]
    return out


def windows(classes: np.ndarray) -> np.ndarray:
    """The overlapping windows of a candidate's character classes."""
    return np.lib.stride_tricks.sliding_window_view(classes, WIDTH)[::STEP]


def _holding(start: int, end: int, own: list[Span], count: int) -> list[bool]:
    """Which of a candidate's windows hold a finding of the rules, or at least 12 characters of one."""
    if count == 1:
        return [_overlaps(start, end, own)]
    lows = [start - CONTEXT + k * STEP for k in range(count)]
    return [any(min(b, end, low + WIDTH) - max(a, start, low) >= 12 for _, a, b in own) for low in lows]


class CharacterNetwork:
    """One convolution over five characters, the strongest response of each filter, and a logistic output."""

    def __init__(self, filters: int = 24, width: int = 5, seed: int = 5):
        random = np.random.default_rng(seed)
        self.width = width
        self.kernel = random.normal(0, 0.3, (width, CLASSES, filters))
        self.bias, self.out, self.constant = np.zeros(filters), random.normal(0, 0.3, filters), 0.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps = x.shape[1] - self.width + 1
        response = self.bias + sum(self.kernel[k][x[:, k : k + steps]] for k in range(self.width))
        where = response.argmax(1)
        pooled = np.maximum(np.take_along_axis(response, where[:, None], 1)[:, 0], 0)
        return np.clip(pooled @ self.out + self.constant, -30, 30), pooled, where

    def evidence(self, candidates: list[np.ndarray]) -> np.ndarray:
        """Log odds of each candidate's likeliest window holding a secret."""
        x = [windows(c) for c in candidates]
        first = np.cumsum([0, *map(len, x[:-1])])
        x = np.concatenate(x)
        odds = np.concatenate([self._forward(x[i : i + 2000])[0] for i in range(0, len(x), 2000)])
        return np.maximum.reduceat(odds, first)

    def fit(self, x: np.ndarray, y: np.ndarray, share: float, epochs: int, rate: float = 0.02, seed: int = 6) -> None:
        """Adam steps on the log loss. Both classes weigh the same where ``share`` of all windows hold a secret."""
        random = np.random.default_rng(seed)
        weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
        names = ("kernel", "bias", "out", "constant")
        first, second, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
        for _ in range(epochs):
            order = random.permutation(len(x))
            for rows in np.array_split(order, max(1, len(x) // 64)):
                odds, pooled, where = self._forward(x[rows])
                error = (1 / (1 + np.exp(-odds)) - y[rows]) * weight[rows] / len(rows)
                back = error[:, None] * self.out * (pooled > 0)
                kernel = np.zeros_like(self.kernel)
                filters = np.arange(len(self.out))
                for k in range(self.width):
                    np.add.at(kernel[k], (np.take_along_axis(x[rows], where + k, 1), filters), back)
                slopes = {"kernel": kernel, "bias": back.sum(0), "out": error @ pooled, "constant": error.sum()}
                step += 1
                for n in names:
                    first[n] = 0.9 * first[n] + 0.1 * slopes[n]
                    second[n] = 0.99 * second[n] + 0.01 * slopes[n] ** 2
                    move = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-8)
                    setattr(self, n, getattr(self, n) - rate * move)

    def numbers(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([self.kernel.ravel(), self.bias, self.out, [self.constant]])

    def set_numbers(self, row: np.ndarray) -> None:
        """Take the weights from a row of ``numbers``."""
        kernel, self.bias, self.out, last = np.split(row, np.cumsum([self.kernel.size, len(self.bias), len(self.out)]))
        self.kernel, self.constant = kernel.reshape(self.kernel.shape), float(last[0])


def _overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(a < end and start < b for _, a, b in spans)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            own = None
            for m in CANDIDATE.finditer(text or ""):
                own = base_spans(text) if own is None else own
                found = [s for s in own if _overlaps(*m.span(), [s])]
                classes = seen(text, *m.span())
                holding = _holding(*m.span(), found, len(windows(classes)))
                rows.append((zlib.crc32(f"{doc} {m.start()}".encode()), classes.tobytes(), bytes(holding), sum(holding),
                             bool(found)))
        columns = zip(*rows) if rows else [[]] * 5
        types = pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["place", "classes", "holding", "hits", "found"])


def learning_candidates(docs: DataFrame) -> DataFrame:
    """All candidates of all texts as the network sees them.

    ``holding`` has a byte for each window, 1 where it holds a finding of the rules, and ``hits`` is their sum. ``found``
    tells whether the candidate overlaps a finding. ``place`` is a hash of where it stands.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _examples, "place long, classes binary, holding binary, hits long, found boolean")


class SecretModel:
    """The network, trained on all candidates of a table or list of texts, and its threshold.

    With fewer than 8 findings, or 8 candidates that are none, there is no network and nothing is added.
    """

    def __init__(self, texts: DataFrame | list[str]):
        self.network = None
        every = kept(learning_candidates(text_table(texts)), "candidates")
        sizes = dict(every.groupBy("found").count().collect())
        if min(sizes.get(True, 0), sizes.get(False, 0)) < 8 or sum(sizes.values()) < 40:
            return
        held = F.col("found") & (F.col("place") % 4 == 0)
        self.network = CharacterNetwork()
        self._train(every.filter(~held), math.ceil(sum(sizes.values()) / TASK_CANDIDATES))
        findings = self._evidence(every.filter("found").withColumn("held", held))
        # Steps of 0.01 between -30 and 30, so at most 6,001 counts of each kind.
        counts = findings.groupBy("held", "step").agg(F.count("*").alias("n")).orderBy("step").collect()
        own = [(r.step, r.n) for r in counts if r.held] or [(r.step, r.n) for r in counts]
        passed = np.cumsum([n for _, n in own])
        self.threshold = own[int(np.searchsorted(passed, (1 - RECALL) * passed[-1], "right"))][0] / 100

    def _train(self, rows: DataFrame, tasks: int) -> None:
        """Train on parts of the rows side by side and average the networks, weighted by windows, after each round."""
        network = self.network
        share = rows.agg(F.sum("hits") / F.sum(F.length("holding"))).first()[0]
        share = min(max(share, 1e-6), 1 - 1e-6)

        def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [r for b in batches for r in zip(b.column("classes").to_pylist(), b.column("holding").to_pylist())]
            if own:
                x = np.concatenate([windows(np.frombuffer(c, np.uint8)) for c, _ in own])
                y = np.frombuffer(b"".join(h for _, h in own), np.uint8).astype(float)
                network.fit(x, y, share, ROUND_EPOCHS)
                yield pa.RecordBatch.from_arrays([pa.array([len(y)]), pa.array([network.numbers().tobytes()])],
                                                 ["n", "numbers"])

        # Sorted, so that a task learns the same when it runs again.
        parts = rows.repartition(tasks, "place").sortWithinPartitions("place", "classes", "holding")
        for _ in range(ROUNDS):
            found = sorted(map(tuple, parts.mapInArrow(fitted, "n long, numbers binary").collect()))
            network.set_numbers(np.average([np.frombuffer(v) for _, v in found], axis=0, weights=[n for n, _ in found]))

    def _evidence(self, rows: DataFrame) -> DataFrame:
        """Rows ``(held, step)``: the evidence for each candidate in hundredths, rounded down."""
        network = self.network

        def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if len(b):
                    odds = network.evidence([np.frombuffer(c, np.uint8) for c in b.column("classes").to_pylist()])
                    yield pa.RecordBatch.from_arrays([b.column("held"), pa.array(np.floor(odds * 100).astype(int))],
                                                     ["held", "step"])

        return rows.select("classes", "held").mapInArrow(judged, "held boolean, step long")

    def added(self, texts: list[tuple[str, list[Span]]]) -> list[list[Span]]:
        """Candidates above the threshold that overlap none of the rules' spans."""
        out: list[list[Span]] = [[] for _ in texts]
        if self.network is None:
            return out
        free = [(i, *m.span()) for i, (text, own) in enumerate(texts) for m in CANDIDATE.finditer(text)
                if not _overlaps(*m.span(), own)]
        if free:
            odds = self.network.evidence([seen(texts[i][0], a, b) for i, a, b in free])
            for (i, a, b), own in zip(free, odds):
                if own >= self.threshold:
                    out[i].append(("learned", a, b))
        return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find passwords, tokens and keys in every whole ``text``.

    Returns one row per input row: ``doc_id``, the number of spans that the rules find (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` (digest of these) and ``spans`` (these and the network's, of kind ``learned``, as
    ``kind:start:end`` in characters). The network learns from the candidates of all texts; with fewer than 8 findings
    among them, only the rules apply.
    Null and empty texts have no spans; other columns are ignored.
    """
    return span_table(docs, base_spans, SecretModel(docs).added, (*BASE_KINDS, "learned")).drop("n_learned")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return find_secrets(table(spark, folder, "documents"))
