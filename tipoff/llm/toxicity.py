"""Toxicity scores from weak supervision.

Many weak voters look at each document: one for every word beginning that is telling in a sample of labelled
documents (the lexicon), and a few for patterns of writing. A generative model estimates how often each voter
fires on toxic and on clean documents, and which voters fire together, and turns their votes into a
probability. A linear classifier is trained on these probabilities alone and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.storage import kept, table
from tipoff.llm.text_hashing import Words, slices, words

# Most labelled documents of each class, and most unlabelled ones, that the models learn from.
SAMPLE_PER_CLASS = 2000
BEGINNINGS = (4, 5, 6, 64)
LEXICON_SIZE = 1000
LEAST_DOCUMENTS = 4
FILTER_BITS = 22
PATTERNS = ("exclamations", "capitals", "long words", "few words")


def _telling(w: Words, texts: pa.Array) -> np.ndarray:
    """Pattern votes, one row per text: shouting punctuation, mostly capitals, long words, hardly any words."""
    out = np.zeros((len(texts), len(PATTERNS)), bool)
    sizes = np.maximum(w.counts, 1)
    lengths = np.concatenate([[0], np.cumsum(w.end - w.start)])
    out[:, 2] = (lengths[w.first[1:]] - lengths[w.first[:-1]]) / sizes > 9
    out[:, 3] = w.counts < 5
    for i, text in enumerate(texts.to_pylist()):
        text = text or ""
        out[i, 0] = text.count("!") * 50 > sizes[i]
        out[i, 1] = len(text) > 20 and text.isupper()
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sampled document's distinct word-beginning hashes and its pattern votes."""
    for batch in batches:
        for part in slices(batch, "text"):
            w = words(part.column("text"), punctuation=False)
            hashes = np.stack([w.beginnings(n) for n in BEGINNINGS], 1).view(np.int64)
            own = [np.unique(hashes[a:b]) for a, b in zip(w.first[:-1], w.first[1:])]
            votes = [v.tobytes() for v in _telling(w, part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(own, pa.list_(pa.int64())),
                                              pa.array(votes, pa.binary())], ["toxic", "features", "patterns"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrated(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Turn evidence into probabilities by the scale and offset that suit the known ``labels`` (1, 0 or -1) best."""
    known = labels >= 0
    x = (evidence - evidence[known].mean()) / (evidence[known].std() + 1e-9)
    sizes = [(labels == 0).sum(), (labels == 1).sum()]
    # Targets just inside 0 and 1 keep the scale finite where the evidence parts the classes completely.
    y = np.where(labels[known] == 1, (sizes[1] + 1) / (sizes[1] + 2), 1 / (sizes[0] + 2))
    columns, line = np.stack([x[known], np.ones(known.sum())], 1), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(columns @ line)
        bend = columns.T @ (columns * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        line -= np.clip(np.linalg.solve(bend, columns.T @ (p - y)), -2, 2)
    return _sigmoid(x * line[0] + line[1])


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Probability of each row being toxic, from binary votes (rows x voters) and partly known labels.

    ``labels`` is 1, 0 or -1 (unknown). The model describes both classes by how often each voter fires and by the
    covariance of the voters within a class, so voters that repeat each other carry their evidence once. Known labels
    seed the estimates and calibrate the evidence; expectation maximisation adds the unknown rows. Every
    row's result, known or not, is what its votes say.
    """
    known = labels >= 0
    p = np.where(known, labels, labels[known].mean()).astype(float)
    votes = votes.astype(float)
    for _ in range(rounds):
        toxic, clean = (((q @ votes) + 0.05) / (q.sum() + 1) for q in (p, 1 - p))
        shared = (votes.T @ votes - p.sum() * np.outer(toxic, toxic) - (1 - p).sum() * np.outer(clean, clean)) / len(votes)
        # Few rows show false correlations: each voter's own variance counts twice.
        shared[np.diag_indices(len(shared))] += np.diag(shared).clip(1e-6) + 1e-6
        found = calibrated(votes @ np.linalg.solve(shared, toxic - clean), labels)
        new = np.where(known, labels, found)
        if np.abs(new - p).max() < 1e-2:
            break
        p = new
    return found


def linear_classifier(votes: np.ndarray, targets: np.ndarray, penalty: float = 1e-4,
                      steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by accelerated gradient steps; both classes weigh the same."""
    x = votes.astype(np.float32)
    share = float(np.clip(targets.mean(), 1e-3, 1 - 1e-3))
    weight = np.where(targets > 0.5, 0.5 / share, 0.5 / (1 - share)) / len(targets)
    w, b = np.zeros(x.shape[1]), 0.0
    at_w, at_b, rate = w, b, 4 / (1 + float((x.sum(1) * weight).sum()))
    for step in range(steps):
        error = (_sigmoid(x @ at_w + at_b) - targets) * weight
        new_w, new_b = at_w - rate * (error @ x + penalty * at_w), at_b - rate * error.sum()
        pull = step / (step + 3)
        at_w, at_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b = new_w, new_b
    return w, b


@dataclass
class ToxicityModel:
    """Weights of word beginnings (sorted by hash) and patterns, and the constant term."""

    lexicon: np.ndarray
    weights: np.ndarray
    pattern_weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score of each text, from 0 to 1."""
        w = words(texts, punctuation=False)
        doc = np.repeat(np.arange(len(texts)), w.counts)
        mask = np.uint64((1 << FILTER_BITS) - 1)
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[self.lexicon & mask] = True
        found = []
        for size in BEGINNINGS if len(self.lexicon) else ():
            hashes = w.beginnings(size)
            maybe = np.flatnonzero(seen[hashes & mask])
            at = np.minimum(np.searchsorted(self.lexicon, hashes[maybe]), len(self.lexicon) - 1)
            right = self.lexicon[at] == hashes[maybe]
            found.append(doc[maybe[right]] * len(self.lexicon) + at[right])
        total = self.constant + _telling(w, texts) @ self.pattern_weights
        if found:
            hits = np.unique(np.concatenate(found))
            total = total + np.bincount(hits // len(self.lexicon), self.weights[hits % len(self.lexicon)], len(texts))
        return _sigmoid(total)


def _lexicon(rows: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Hashes of the most telling word beginnings, sorted; Spark counts the documents that have each."""
    counts = (rows.filter("toxic >= 0").select("toxic", F.explode("features").alias("term")).groupBy("term")
              .agg(F.count_if(F.col("toxic") == 1).alias("on_toxic"), F.count_if(F.col("toxic") == 0).alias("on_clean"))
              .filter(F.col("on_toxic") >= min(LEAST_DOCUMENTS, n_toxic)).toArrow())
    terms, on_toxic, on_clean = (counts.column(c).to_numpy() for c in ("term", "on_toxic", "on_clean"))
    order = np.argsort(terms.view(np.uint64))
    terms, on_toxic, on_clean = terms.view(np.uint64)[order], on_toxic[order], on_clean[order]
    lift = (on_toxic + 0.5) / (n_toxic + 1) / ((on_clean + 0.5) / (n_clean + 1))
    value = np.where(lift > 3, on_toxic * np.log(lift), 0)
    best = np.argsort(-value, kind="stable")[:LEXICON_SIZE]
    return np.sort(terms[best[value[best] > 0]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit the voters, the label model and the classifier.

    Learns from at most ``per_class`` toxic, as many clean and as many unlabelled documents, chosen by a hash of
    their ids. ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values and null count as unlabelled).
    Without labels of both classes, every document scores 0.
    """
    marked = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    others = (docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
              .select("doc_id", F.lit(-1).alias("toxic")))
    chosen = [rows.orderBy(order).limit(per_class) for rows in
              (marked.filter("toxic = 1"), marked.filter("toxic = 0"), others)]
    sample = chosen[0].union(chosen[1]).union(chosen[2])
    # At most three times per_class pairs of numbers, so broadcasting them is safe at any table size.
    rows = kept(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
                .mapInArrow(_features, "toxic int, features array<long>, patterns binary"), "toxicity-sample")
    sizes = dict(rows.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(len(PATTERNS)), -30.0)

    lexicon = _lexicon(rows, sizes[1], sizes[0])

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            votes = [np.packbits(np.concatenate([np.isin(lexicon, np.array(own, np.int64).view(np.uint64)),
                                                 np.frombuffer(patterns, bool)])).tobytes()
                     for own, patterns in zip(b.column("features").to_numpy(False), b.column("patterns").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("toxic"), pa.array(votes, pa.binary())], ["toxic", "votes"])

    found = sorted(map(tuple, rows.mapInArrow(voted, "toxic int, votes binary").collect()))
    toxic = np.array([t for t, _ in found], int)
    packed = np.frombuffer(b"".join(v for _, v in found), np.uint8).reshape(len(found), -1)
    votes = np.unpackbits(packed, 1, len(lexicon) + len(PATTERNS)).astype(bool)
    weights, constant = linear_classifier(votes, label_model(votes, toxic))
    return ToxicityModel(lexicon, weights[: len(lexicon)], weights[len(lexicon):], constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``score`` (0 to 1, higher: toxic likelier) to ``docs``, from its whole ``text`` alone.

    Null and empty texts score as texts without any words. Columns named ``score`` are replaced.
    """
    from pyspark.sql.pandas.functions import arrow_udf

    @arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in texts:
            parts = slices(pa.RecordBatch.from_arrays([text], ["text"]), "text")
            yield pa.array(np.concatenate([model.scores(p.column("text")) for p in parts] or [np.zeros(0)]))

    return docs.withColumn("score", scored("text"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, folder, "labels").filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
