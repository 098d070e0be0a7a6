"""Stages of the corpus pipeline on small made-up rows."""

import numpy as np

import corpus_pipeline
from corpus_pipeline import without_near_duplicates, without_repeated_text


def test_unrelated_texts_survive_missing_and_repeated_ids(spark):
    draw = np.random.default_rng(6)
    a, b, c, d, e, f = (" ".join(f"w{x}" for x in draw.integers(0, 10**6, 60)) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (3, e), (5, e), (None, e), (9, None), (None, f), (8, f)]
    got = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert got.columns == ["doc_id", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, a), (None, b), (7, c), (7, d), (3, e), (9, None), (8, f)], key=str)


def test_repeated_text_is_cut_without_other_losses(spark):
    draw = np.random.default_rng(7)
    shared = "".join(draw.choice(list("abcdefgh é"), 400))
    rows = [(1, f"first {shared}", 406), (2, f"ends in � {shared} �", 412), (3, shared, 400), (4, "", 0), (5, None, None),
            (6, f"short {shared[:90]}", 96)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in without_repeated_text(spark, df, "").collect()}
    # The space before the passage is shared as well.
    assert got == {1: (f"first {shared}", 406), 2: ("ends in � �", 11), 4: ("", 0), 5: (None, None), 6: (f"short {shared[:90]}", 96)}


def test_whole_pipeline(spark, tmp_path):
    draw = np.random.default_rng(8)
    words = "the of and to in is that for it was with be by on not he his but at are this have from or had an they".split()
    texts = [" ".join(draw.choice(words, 80)) for _ in range(12)]
    leak = "one two three four five six seven eight nine ten"
    rows = [(k, t, "en", "made up") for k, t in enumerate(texts)] + [
        (20, texts[0], "en", None), (21, "123 456", None, None), (22, f"{texts[1][:200]} {leak}", "en", None), (23, None, None, None)]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/full/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/empty/documents.parquet")
    for name in "full", "empty":
        spark.createDataFrame([("i", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    done = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert done.columns == ["doc_id", "text", "lang", "source", "ids"]
    got = done.collect()
    assert sorted(r.doc_id for r in got) == list(range(12)) and all(r.ids for r in got)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").collect() == []
