"""Decontamination, languages, quality, token store, WARC and chat operators on small made-up rows."""

import os
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerofeed.llm import chat, decontaminate, warc
from aerofeed.llm.decontaminate import find_benchmark_text
from aerofeed.llm.language import fit_languages, identify_languages
from aerofeed.llm.quality import judge_quality
from aerofeed.llm.token_store import find_tokens, read_tokens, write_tokens


def texts(spark, rows):
    """Documents with a column that has the name of many a result."""
    return spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, score int")


PASSAGE = "one two three four five six seven eight nine ten eleven"


def test_benchmark_passages(spark):
    docs = texts(spark, [(1, f"before, {PASSAGE.upper()}! after"), (2, "one two three four five six seven eight nine"),
                         (3, "Short item"), (4, None), (5, ""), (5, "short, ITEM short item"), (None, "nothing")])
    items = spark.createDataFrame([("a", PASSAGE), ("b", "short item"), ("b", "short item"), ("c", None), (None, "...")],
                                  "item_id string, text string")
    got = find_benchmark_text(docs, items).select("doc_id", "n_words", "hits", "items", "score").collect()
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(h) for h in r.hits], r["items"]) for r in got))
    assert found == [(0, 1, [], []), (1, 13, [(1, 12)], ["a"]), (2, 9, [], []), (3, 2, [(0, 2)], ["b"]), (4, 0, [], []),
                     (5, 0, [], []), (5, 4, [(0, 4)], ["b"])]
    assert all(r.score == 1 for r in got)
    assert find_benchmark_text(docs, items.limit(0)).filter(F.size("hits") > 0).isEmpty()
    assert find_benchmark_text(docs.limit(0), items).isEmpty()


def test_full_filter_only_costs_comparisons(spark, monkeypatch):
    # Made-up texts of few words, so that nearly every place looks like a window of some item.
    draw = np.random.default_rng(6)
    made = lambda n: " ".join(draw.choice(list("abcdef"), n))
    items = [(k, made(draw.integers(1, 40))) for k in range(60)]
    rows = [(k, f"{made(30)} {items[k][1]} {made(30)}" if k % 3 else made(50)) for k in range(60)]
    docs, bench = texts(spark, rows), spark.createDataFrame(items, "item_id int, text string")
    want = []
    for k, text in rows:
        own, hit, found = text.split(), set(), set()
        for item, other in items:
            other = other.split()
            size = min(4, len(other))
            windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)}
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        want.append((k, hit, sorted(found)))
    monkeypatch.setattr(decontaminate, "MOST_BITS", 1 << 7)
    got = find_benchmark_text(docs, bench, window=4).orderBy("doc_id").collect()
    assert [(r.doc_id, {i for h in r.hits for i in range(h.start, h.end)}, r["items"]) for r in got] == want


def test_languages(spark):
    words = {"en": "the quick brown fox jumps over that lazy dog with some friends".split(),
             "de": "der schnelle braune fuchs springt über den faulen hund mit freunden".split()}
    draw = np.random.default_rng(1)
    rows = [(lang, " ".join(draw.choice(own, 30))) for lang, own in words.items() for _ in range(60)]
    model = fit_languages(spark.createDataFrame(rows[::2] + [("en", None), (None, "x"), ("de", "123")], "lang string, text string"))
    got = identify_languages(spark.createDataFrame(rows[1::2], "lang string, text string"), model)
    assert got.filter("lang = lang_pred and not rejected and score between 0 and 1").count() == 60
    rows = texts(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "½ 10² 3³ Ⅷ"), (5, "жук " * 50)])
    odd = identify_languages(rows, model).collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and all(r.rejected for r in odd)
    nothing = fit_languages(spark.createDataFrame([], "lang string, text string"))
    got = [(r.lang_pred, r.rejected) for r in identify_languages(rows, nothing).collect()]
    assert got == [("und", True)] * 4 + [("und", False)]


def test_unlearned_languages_are_rejected_despite_short_training_texts(spark):
    # Made-up texts from common words; some of the learned ones are a single rare word.
    words = {"en": "the of and to in is that for it was with be by on not he his but at are this have from or had an they which",
             "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat"}
    other = {"da": "og det er af de der ikke har været til at som på han var hun sig fra men også efter blev under skal ville år",
             "fi": "ja on ei se että hän oli mutta kuin niin myös kun vain ovat olla mitä joka tämä sitten jos voi sen minä kanssa",
             "pl": "nie się to jest że jak po co tak za od przez dla ale był czy już tylko może być który jego rok ludzie miasto"}
    draw = np.random.default_rng(5)
    made = lambda own, n: " ".join(draw.choice(own.split(), n))
    learned = [(lang, made(own, n)) for lang, own in words.items() for n in [4, 8, 15, 30, 60, 120, 240] * 20]
    learned += [("en", word) for word in "Xylqwz Kjipf Bvuzzo Gwmpyk Rrtaqj Hoxcvu Fnukbi Zsgyjo".split()]
    model = fit_languages(spark.createDataFrame(learned, "lang string, text string"))
    rows = [(None, made(own, 200)) for own in other.values() for _ in range(20)]
    rows += [(lang, made(own, n)) for lang, own in words.items() for n in (5, 10, 20, 50, 200, 1000) for _ in range(20)]
    got = identify_languages(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert all(r.rejected if r.lang is None else r.lang == r.lang_pred and not r.rejected for r in got)


def test_languages_made_up_of_copies_are_learned(spark):
    rows = [("en", f"the house number {k} is old") for k in range(300)]
    rows += [("de", f"das alte haus {k}") for k in range(20)] * 500 + [("fr", "une vieille maison")] * 5000
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"), rows=90)
    assert set(model.languages) == {"de", "en", "fr"}


def test_quality_outliers(spark):
    draw = np.random.default_rng(2)
    rows = [(k, " ".join(f"w{x}" for x in draw.integers(0, 5000, draw.integers(80, 200))), "en", "web") for k in range(300)]
    rows += [(1000, "### $$$ ||| " * 3 + " ".join(f"#{x}$|<>&%" for x in range(100)), "en", "web"), (1001, None, None, None),
             (1002, "too short", "en", "web"), (1003, "a b c d e f " * 10, "en", "web")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
           .collect()}
    assert len(got) == 304 and all(got[k].kept for k in range(300))
    assert not got[1000].base_failed and not got[1000].kept
    assert all(got[k].base_failed and not got[k].kept for k in (1001, 1002, 1003))


def test_quality_rejects_texts_full_of_bars(spark):
    # Made-up texts; the last 20 have a bar after every word, about a seventh of their characters.
    draw = np.random.default_rng(3)
    rows = [(k, (" " if k < 300 else " | ").join(f"w{x}" for x in draw.integers(10000, 99999, draw.integers(80, 200))), "en", "web")
            for k in range(320)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(300)) and not any(r.base_failed for r in got)


def test_quality_judges_small_tables(spark):
    # Made-up texts; the last one is mostly symbols.
    draw = np.random.default_rng(4)
    rows = [(k, " ".join(f"w{x}" + "#$%" * (k == 40) for x in draw.integers(10000, 99999, 90)), "en", f"s{k % 3}")
            for k in range(41)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(40)) and all(r.distance is not None for r in got)


def test_token_store(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(5, "Hello, world.  Two blanks"), (-3, None), (9, "a\nb\t.c..."), (9, "same id"), (None, "no id"), (7, "x" * 5000)]
    write_tokens(texts(spark, rows), str(tmp_path / "store"), path)
    got = read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, -3, 5, 7, 9, 9]
    ids = lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 2]
    stored = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(map(str, stored)) == sorted(str((k, ids(t))) for k, t in rows)
    assert [r.start for r in got] == np.cumsum([0, *(len(i) for _, i in stored)])[:-1].tolist()
    keys = spark.createDataFrame([(5,), (6,), (None,), (-3,), (5,), (10**12,)], "doc_id long")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in find_tokens(keys, str(tmp_path / "store")).collect()}
    assert found == {5: ids(rows[0][1]), -3: [2]}


def test_archives(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "<p>same\r\n\r\n</p>"), (2, None, "<p>same\r\n\r\n</p>"), (3, "http://c", None),
                                   (4, "http://d\r\nX: y", "é" * 3_000_000)], "page_id long, url string, html string")
    files = warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "whole")).collect()
    files = warc.normalise_archives(spark.createDataFrame(files), str(tmp_path / "records")).collect()
    got = {r.page_id: r for r in warc.read_archives(spark.createDataFrame(files)).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        1: ("revisit", 2, 15), 2: ("response", None, 15), 3: ("response", None, 0), 4: ("response", None, 6_000_000)}
    assert got[2].payload == b"<p>same\r\n\r\n</p>" and got[1].payload is None
    assert all(r.payload_digest == warc.digest((h or "").encode()) for r, h in
               ((got[p.page_id], p.html) for p in pages.collect()))


def test_chats_read_back(spark):
    # Made-up turns, some of which hold the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", "back\\slash \\1 <b>"),
             (2, 0, "assistant", "first"), (3, 0, "user", None), (3, 1, "assistant", ""), (4, 0, "odd\n<role>", "x")]
    chats = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: r for r in chats.select("conv_id", "valid", chat.learned_text(F.col("segments")).alias("learned"),
                                              chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns")).collect()}
    for k in (1, 2, 3, 4):
        assert [tuple(t) for t in got[k].turns] == [(r, t or "") for c, _, r, t in turns if c == k]
    assert [got[k].valid for k in (1, 2, 3, 4)] == [True, False, True, False]
    assert [got[k].learned for k in (1, 2, 3, 4)] == ["back\\slash \\1 <b>", "first", "", ""]
    assert not re.search("Python|Arrow", chats._jdf.queryExecution().executedPlan().toString())
