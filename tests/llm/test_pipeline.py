"""The corpus pipeline from documents to token files, on documents made up for the test."""

import random

import corpus_pipeline


def test_pipeline_drops_mixes_and_encodes(spark, tmp_path):
    r = random.Random(1)

    def text(n, *extra):
        return " ".join([f"w{r.randrange(4000)}" for _ in range(n)] + list(extra))

    leak, copied = text(20), text(80)
    texts = [text(60, *["vilewort"] * (i % 4 == 0)) for i in range(240)]
    texts += [copied, copied.upper(), text(30) + " " + leak, None, ""]
    docs = [(i, t, "en", "small" if i % 6 == 5 else "big", len(t or ""), 0.9) for i, t in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score double").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, "w1")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    stored = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, stored, folder)
    assert clean.columns == stored.columns and {x.score for x in clean.select("score").distinct().collect()} == {0.9}

    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    order = [x.doc_id for x in rows]
    kept = {i for i in range(240) if i % 4} | {240, 243, 244}
    assert len(kept ^ set(order)) <= 4 and not {241, 242} & set(order)
    assert {order.count(i) for i in set(order)} == {1, 2}
    assert all(docs[i][3] == "small" for i in set(order) if order.count(i) == 2)
    assert sum(a == b for a, b in zip(order, order[1:])) <= 3 and order != sorted(order)
    assert [x.start for x in rows] == [sum(y.n_tokens for y in rows[:i]) for i in range(len(rows))]
