"""Rearranged texts against a plain version with a regular expression.  All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from aerofeed.llm.infill import BLOCK, UnitIndex, fill_in_middle, original_text


def plain_form(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    psm = f"<P>{prefix}<S>{suffix}<M>{middle}"
    spm = f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), *(("spm", len(prefix), len(middle), spm) if h[3] % 100 < 20 else ("psm", len(prefix), len(middle), psm))


def made_up_texts():
    rng = random.Random(12)
    texts = ["", "a", "é", "<", "<P>", "x <M> y", "<P", "P>", "\n\n", "word" * 5000, "日本 🎉" * 3000, "a b" * 4000, "Z" * BLOCK,
             "@[`{" * 30]
    return texts + ["".join(rng.choice("abZ é.\n<>PSM🎉") for _ in range(rng.randrange(200))) for _ in range(300)]


def test_rows_equal_the_plain_version(spark):
    texts = made_up_texts()
    rows = [(k, text, "kept") for k, text in enumerate(texts)] + [(1000, None, None), (3, "again", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, FORM string").repartition(4)
    done = fill_in_middle(df).withColumn("restored", original_text(F.col("output"), F.col("form")))
    assert done.columns == ["doc_id", "text", "units", "form", "prefix_chars", "middle_chars", "output", "restored"]
    got = done.collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:7] == plain_form(r.doc_id, r.text or ""), r.text
        assert r.restored == (r.text or "")
    assert {r.form for r in got} == {"psm", "spm", "plain"}


def test_every_cut_of_a_text_over_many_blocks():
    text = ("Wort é🎉, " * 20 + "x" * 3 * BLOCK) * 3
    index, at = UnitIndex(text), 0
    for k, unit in enumerate(re.findall(r"[A-Za-z]+|[^A-Za-z]", text)):
        assert index.offset(k) == at
        at += len(unit)
    assert index.offset(index.units) == len(text)


def test_missing_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "one two")], "doc_id long, text string")
    assert fill_in_middle(df).first().units == 3
    assert fill_in_middle(df.limit(0)).count() == 0
