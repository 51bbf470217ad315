"""Personal data in texts: strict rules, and boosted trees over candidates that the rules miss.

The rules take leftmost matches that do not overlap, so a phone number followed by a card number can swallow it and
fail as a whole. Generators with high recall therefore propose more, overlapping spans. Boosted trees, trained on
what the rules find in the whole table, judge each by format and context, and a threshold per kind, set on held-out
texts, selects those to redact besides.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.boosting import BoostedTrees
from tipoff.llm.spans import Span, span_table, text_table
from tipoff.llm.storage import table

KINDS = ("email", "ip", "card", "phone")
LEAST_PRECISION = 0.95
# Lengths and counts above this look the same to the trees, so that there are few different candidates.
MOST_COUNTED = 40

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

PROPOSED = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"),
    "ip": re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
}
DIGITS = re.compile("[0-9]")
# Groups of digits and what may stand between two of them in one number.
GROUP = re.compile(r"\+?\(?[0-9]+\)?")
BETWEEN = re.compile(r"[\x20().-]{0,3}")
# Allowed total lengths.
LENGTHS = {"card": (13, 19), "phone": (10, 15)}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def base_spans(text: str) -> list[Span]:
    """Spans by the strict rules, leftmost and not overlapping within a kind."""
    found = _emails(text)
    if DIGITS.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in
                                                                      (p.lstrip("0") for p in m[0].split(".")))]
        for kind, pattern, low, high in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = "".join(DIGITS.findall(m[0]))
                if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def numbers(text: str) -> list[Span]:
    """Every run of whole digit groups whose total length a card or phone number may have."""
    groups = [(*m.span(), len(DIGITS.findall(m[0]))) for m in GROUP.finditer(text)]
    found = []
    for i, (start, _, _) in enumerate(groups):
        total = 0
        for k in range(i, len(groups)):
            if k > i and not BETWEEN.fullmatch(text, groups[k - 1][1], groups[k][0]):
                break
            total += groups[k][2]
            if total > 19:
                break
            found += [(kind, start, groups[k][1]) for kind, (low, high) in LENGTHS.items() if low <= total <= high]
    return found


def proposals(text: str) -> list[Span]:
    """Candidate spans of every kind; they may overlap each other."""
    kinds = [k for k in KINDS if k != "email" or "@" in text or "at" in text]
    if not DIGITS.search(text):
        kinds = kinds[:1] if "@" in text or "(at)" in text or "[at]" in text else []
    found = [(k, *m.span()) for k in kinds if k in PROPOSED for m in PROPOSED[k].finditer(text)]
    return found + (numbers(text) if "phone" in kinds else [])


def features(text: str, span: Span) -> list[int]:
    """Format and context of a candidate, in numbers up to ``MOST_COUNTED``."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 2]
    digits = "".join(DIGITS.findall(own))
    parts = own.split(".")

    def character(c: str) -> int:
        return 0 if not c else 1 if c.isspace() else 2 if c.isdigit() else 3 if c.isalpha() else 4

    seen = [KINDS.index(kind), len(own), len(digits), sum(c.isalpha() for c in own), own.count("."), own.count("-"),
            own.count(" "), own.startswith("+"), "@" in own, "(" in own, bool(digits) and luhn(digits),
            len(parts) == 4 and all(p.isdigit() and int(p) <= 255 for p in parts), character(before[-1:]),
            character(after[:1]), character(after[1:2]), bool(re.search("(?i)mail|phone|tel|call|card|addr", before))]
    return [min(int(n), MOST_COUNTED) for n in seen]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each combination of features occurs, in held-out texts and others, and is a finding of the rules."""
    for batch in batches:
        found: Counter = Counter()
        for text in filter(None, batch.column("text").to_pylist()):
            spans = proposals(text)
            own = set(base_spans(text)) if spans else ()
            held = bool(spans) and zlib.crc32(text.encode()) % 4 == 0
            found.update((bytes(features(text, s)), s in own, held) for s in spans)
        columns = zip(*((*key, n) for key, n in found.items())) if found else ([], [], [], [])
        types = pa.binary(), pa.bool_(), pa.bool_(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["features", "right", "held", "n"])


def candidate_counts(docs: DataFrame) -> DataFrame:
    """Rows ``(features, right, held, n)``: the candidates of all texts, counted by what the trees see of them."""
    counted = docs.select("text").mapInArrow(_counted, "features binary, right boolean, held boolean, n long")
    return counted.groupBy("features", "right", "held").agg(F.sum("n").alias("n"))


class PersonalDataModel:
    """Boosted trees and a threshold for each kind, learned from every candidate of a table or list of texts."""

    def __init__(self, texts: DataFrame | list[str]):
        # A few hundred rows, however large the table is.
        rows = sorted(map(tuple, candidate_counts(text_table(texts)).collect()))
        self.trees, self.thresholds = None, {}
        x = np.array([list(r[0]) for r in rows], float)
        right, held, n = (np.array([r[k] for r in rows], float) for k in (1, 2, 3))
        learned = held == 0
        if n.sum() < 20 or len(set(right[learned])) < 2:
            return
        self.trees = BoostedTrees().fit(x[learned], right[learned], n[learned])
        p = self.trees.predict(x)
        for k, kind in enumerate(KINDS):
            own = (held == 1) & (x[:, 0] == k)
            levels, level = np.unique(-p[own], return_inverse=True)
            precision = np.cumsum(np.bincount(level, (n * right)[own])) / np.cumsum(np.bincount(level, n[own]))
            good = np.flatnonzero(precision >= LEAST_PRECISION)
            if len(good):
                self.thresholds[kind] = max(0.5, float(-levels[good[-1]]))

    def added(self, texts: list[tuple[str, list[Span]]]) -> list[list[Span]]:
        """Candidates above their threshold that overlap neither the rules' spans nor a likelier candidate."""
        out: list[list[Span]] = [[] for _ in texts]
        free = [(i, s) for i, (text, own) in enumerate(texts) if self.trees for s in proposals(text)
                if s[0] in self.thresholds and not any(a < s[2] and s[1] < b for _, a, b in own)]
        if free:
            p = self.trees.predict(np.array([features(texts[i][0], s) for i, s in free], float))
            for k in np.argsort(-p, kind="stable"):
                i, span = free[k]
                if p[k] >= self.thresholds[span[0]] and not any(a < span[2] and span[1] < b for _, a, b in out[i]):
                    out[i].append(span)
        return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in every whole ``text``.

    Returns one row per input row: ``doc_id``, the number of spans that the rules find (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256`` (digest of these) and ``spans`` (these and the model's, as ``kind:start:end`` in
    characters). The trees learn from the candidates of all texts; with fewer than 20 of them, only the rules apply.
    Null and empty texts have no spans; other columns are ignored.
    """
    return span_table(docs, base_spans, PersonalDataModel(docs).added, KINDS)


def redact(text: str, spans: str) -> str:
    """Replace each span, as written in ``spans``, by its kind in angle brackets."""
    taken, parts = 0, []
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= taken:
            parts += [text[taken : int(start)], f"<{kind}>"]
        taken = max(taken, int(end))
    return "".join([*parts, text[taken:]])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(table(spark, folder, "documents"))
