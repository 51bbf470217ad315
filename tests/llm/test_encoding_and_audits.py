"""Filter audits, vector codes and byte-pair ids against plain versions. All texts and vectors are made up for the tests."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken

from tipoff.llm import byte_pairs, filter_audit, vector_codes

WHITE = " \t\n\v\f\r"


def audited(docs, labels):
    """Run every order over every document, one by one."""
    known = {i: (q == 1, t == 1) for i, q, t in labels}
    failing = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = regex.findall(f"[^{WHITE}]+", text)
        checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                  100 * len(regex.findall("[A-Z]", text)) > 10 * len(text), bool(regex.search("[#$%&*|]", text)),
                  any((t or "") == text and i < doc_id for i, t, _ in docs)]
        failing.append((lang or "", {f for f, fails in zip("ABCDE", checks) if fails}, *known.get(doc_id, (False, False))))
    rows, shapley = {}, Counter()
    for part in {f[0] for f in failing}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left, gone = [f for f in failing if f[0] == part], []
            for step, name in enumerate(order, 1):
                out = [f for f in left if name in f[1]]
                redundant = sum(name in f[1] for f in gone)
                left, gone = [f for f in left if name not in f[1]], gone + out
                shapley[part, name] += len(out)
                rows[part, order, step] = (len(left), len(out), redundant,
                                           sum(f[0] == part and f[1] == {name} for f in failing),
                                           sum(f[2] for f in out), sum(f[3] for f in out))
    return {(p, o, s, *v, shapley[p, o[s - 1]]) for (p, o, s), v in rows.items()}


def test_filter_audit_equals_running_every_order(spark):
    r = random.Random(5)
    texts = [None, "", " \t ", "ÉÀ Ab c", "x" * 5, "A B C", "50 % off", " ".join(f"w{i}" for i in range(150)),
             " ".join(f"w{i % 90}" for i in range(130)), " ".join(f"WORD{i}" for i in range(120)), "é" * 300_000]
    docs = [(i, r.choice(texts), r.choice(["en", "de", "", None])) for i in range(400)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 500, 3)]
    table = spark.createDataFrame([(*d, "clash", True) for d in docs],
                                  "doc_id long, text string, lang string, part string, failed boolean")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.failure_counts(table, marks)).collect()
    assert len(got) == 3 * 600 and set(map(tuple, got)) == audited(docs, labels)
    assert filter_audit.audit_filters(filter_audit.failure_counts(table.limit(0), marks)).count() == 0


def test_repeated_and_null_ids_leave_one_original_of_a_text(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert sum(c.docs for c in counts.collect() if c.failed & filter_audit.COPY) == 3


def test_lattice_edges_share_out_all_orders():
    for n in (1, 3, 5):
        edges = filter_audit.lattice_edges(n)
        assert all(sum(w for _, b, w in edges if b == 1 << i) == np.prod(range(1, n + 1)) for i in range(n))


def compressed(vectors, parts=4, entries=256, rounds=4):
    """Lloyd's rounds with plain whole numbers and a full comparison each time."""
    x = {i: [int(np.floor(1024 * float(c))) for c in v] for i, v in sorted(vectors)}
    width = len(next(iter(x.values()))) // parts
    pieces = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in x.items()}
    books = [[pieces[i][p] for i in list(x)[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in pieces.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    best = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in pieces.items()}
    return {i: ("".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}, books


VECTORS = "vec_id long, embedding array<float>, label int, entry string"


@pytest.mark.parametrize("spread", [1, 300])
def test_vector_codes_equal_full_comparisons(spark, spread):
    r = np.random.default_rng(spread)
    rows = [(i, (spread * np.round(r.normal(size=8), 2 if i % 3 else 0)).astype("f4").tolist()) for i in range(700)]
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [3e38] * 8]
    table = spark.createDataFrame([(i, v, i % 2 or None, "clash") for i, v in rows]
                                  + [(-1 - i, v, 1, None) for i, v in enumerate(odd)], VECTORS).repartition(7)
    codes, books = vector_codes.compress_vectors(table, entries=16)
    want, want_books = compressed(rows, entries=16)
    got = vector_codes.with_label_error(codes).collect()
    assert {g.vec_id: (g.code, g.error) for g in got} == want and len(got) == len(rows)
    assert [b.tolist() for b in books] == want_books
    flat = ",".join(str(c) for b in want_books for e in b for c in e)
    assert vector_codes.codebooks_sha256(books) == hashlib.sha256(flat.encode()).hexdigest()
    for label in (1, None):
        total = sum(want[i][1] for i, _ in rows if (i % 2 or None) == label)
        assert {g.label_error for g in got if g.label == label} == {total}


def test_vector_codes_of_few_equal_or_no_vectors(spark):
    few = spark.createDataFrame([(5, [1.0] * 8, None, None)] * 3 + [(None, [1.0] * 8, 1, None)], VECTORS)
    assert [(r.code, r.error) for r in vector_codes.compress_vectors(few)[0].collect()] == [("00000000", 0)] * 4
    codes, books = vector_codes.compress_vectors(few.limit(0))
    assert vector_codes.with_label_error(codes).count() == 0 and vector_codes.codebooks_sha256(books)


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)


def test_byte_pair_ids_equal_the_library_and_decode_to_the_text(spark):
    r = random.Random(3)
    signs = "aabehnst'  \n\t\x1c é漢字1２٣💥՘࢏\U00011de0.,"
    texts = ["".join(r.choice(signs) for _ in range(r.randrange(80))) for _ in range(500)]
    texts += [None, "", "a" * 20_000, " " * 5_000 + "x", "ab " * 100_000, "<|endoftext|>", *texts[:5]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(rank_file()),
                                special_tokens={})
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, rank_file()), rank_file()).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text) and row.decoded == text.encode()
    assert byte_pairs.encode_texts(docs.limit(0), rank_file()).count() == 0


def test_merges_follow_ranks_even_where_a_merge_makes_an_earlier_one_possible():
    r = random.Random(8)
    for _ in range(200):
        tokens = {"".join(r.choice("abc") for _ in range(r.randrange(2, 5))).encode() for _ in range(12)}
        ranks = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate(r.sample(sorted(tokens), len(tokens)))}
        library = tiktoken.Encoding("test", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        words = [w for w in ("".join(r.choice("abc") for _ in range(r.randrange(1, 20))) for _ in range(20))
                 if w.encode() not in ranks]
        got = byte_pairs.replay_merges([w.encode() for w in words], ranks)
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [library.encode_ordinary(w) for w in words]
