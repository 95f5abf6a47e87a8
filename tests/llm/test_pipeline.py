"""The corpus pipeline from end to end on made-up documents, and each stage on an empty table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path, no_docs):
    random.seed(8)
    words = [f"word{i}" for i in range(3000)]
    text = lambda n=120: " ".join(random.choices(words, k=n))
    item = text(20)
    made = {i: text() + "\nSubscribe to our letter!" for i in range(12)}
    made |= {20: made[3], 21: "short", 22: "again and again " * 60, 23: f"{text()} {item} {text()}", 24: None}
    rows = [(i, t, "en", "made", len(t or "")) for i, t in made.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in got}
    assert len(got) == 12 and kept - {3, 20} == set(range(12)) - {3}
    assert all(r.n_tokens == len(r.token_ids) for r in got)

    plain = no_docs.select(docs.columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, plain, str(tmp_path)).count() == 0, name
    assert corpus_pipeline.encode(spark, plain, str(tmp_path)).count() == 0


def test_one_of_many_whole_copies_keeps_its_text(spark, tmp_path):
    random.seed(3)
    words = [f"word{i}" for i in range(3000)]
    line = lambda: " ".join(random.choices(words, k=40))
    copied, menu = "\n".join(line() for _ in range(4)), "Home | Wines | Contact us today"
    near = "\n".join(line() for _ in range(30))
    # Twelve whole copies, twelve near copies, and twenty different texts that share a menu.
    made = [copied] * 12 + [f"{near}\nend {i}" for i in range(12)] + [f"{menu}\n{line()}\n{line()}" for _ in range(20)]
    rows = [(i, t, "en", "made", len(t), "mine") for i, t in enumerate(made)]
    kind = "doc_id long, text string, lang string, source string, n_chars long, stage_result string"
    docs = spark.createDataFrame(rows, kind)
    spark.createDataFrame([(1, "word1")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    left = docs.collect()
    assert all(r.stage_result == "mine" for r in left) and sum(r.text == copied for r in left) == 1
    # Of the near copies at least one stays, whole; the others are near enough to it or whole too.
    assert 1 <= sum(r.text.startswith(near) for r in left) == len(left) - 21 <= 12
    assert not any(menu in r.text for r in left) and all(r.n_chars == len(r.text) > 0 for r in left)
