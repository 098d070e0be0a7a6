"""The streaming encoder against the tokenizers library.  All texts are made up for the test."""

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from aerofeed.llm import bpe
from aerofeed.llm.bpe import Decoder, Merges, WordTokenizer, encode_texts, transduce

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def own():
    return WordTokenizer(PATH)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    return tokenizer


def made_up_texts():
    rng = random.Random(4)
    texts = ["", "Hello, World! it's 2024", "a\x1cb \x1f c\x85d\xa0e", "ΑΣ Σ ΟΔΟΣ. İstanbul ẞ", "été ́x",
             "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>", "a" * 3000, "ab" * 900 + "c", "日本語テキスト🎉🎉", "''s 'S don't",
             "​ 　a﻿", "10½² ٣", "antidisestablishmentarianism" * 40]
    letters = "aaabcdeeeinorst tth.,'0é "
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(300))) for _ in range(300)]
    return texts + ["".join(chr(rng.randrange(32, 0x2FFF)) for _ in range(60)) for _ in range(200)]


def test_ids_equal_the_library(own, library):
    tokens = {i: token for token, i in own.ids.items()}
    for text in made_up_texts():
        ids = own.encode(text).tolist()
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == want, text
        decoder = Decoder(tokens)
        assert decoder.feed(ids[:3]) + decoder.feed(ids[3:]) + decoder.end() == library.decode(want, skip_special_tokens=False)


def test_every_character_equals_the_library(own, library):
    odd = []
    for c in range(1, sys.maxunicode + 1, 1 if os.environ.get("ALL_CHARACTERS") else 97):
        if not 0xD800 <= c < 0xE000:
            text = f"a{chr(c)}b1{chr(c)} a{chr(c)}b, {chr(c)}.x"
            if own.encode(text).tolist() != library.encode(text, add_special_tokens=False).ids:
                odd.append(hex(c))
    assert not odd


def test_tokens_go_out_while_a_word_is_read(own):
    read = []

    def letters():
        for k in range(100_000):
            read.append(k)
            yield "abcab"[k % 5]

    first = next(transduce(own.merges, letters()))
    assert first and len(read) <= 8 * own.merges.reach


def test_small_merge_lists_match_plain_merging():
    rng = random.Random(2)
    for _ in range(60):
        vocab, merges = {c: k for k, c in enumerate("ab")}, []
        for _ in range(12):
            pair = rng.choice(list(vocab)), rng.choice(list(vocab))
            if pair not in merges and "".join(pair) not in vocab:
                merges.append(pair)
                vocab["".join(pair)] = len(vocab)
        rules = Merges(vocab, merges, "")
        for _ in range(30):
            text = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 60)))
            parts = list(text)
            for pair in merges:
                k = 0
                while k < len(parts) - 1:
                    if (parts[k], parts[k + 1]) == pair:
                        parts[k:k + 2] = ["".join(pair)]
                    k += 1
            assert list(transduce(rules, text)) == parts


def test_decoder_waits_for_whole_characters(own):
    ids = own.encode("Été 日本 🎉!").tolist()
    decoder = Decoder({v: k for k, v in own.merges.vocab.items()}, "</w>", readable=True)
    pieces = [decoder.feed([i]) for i in ids] + [decoder.end()]
    assert "".join(pieces) == "été 日本 🎉! "
    assert not any("�" in p for p in pieces)


def test_rows(spark, library):
    rows = [(1, "one two", "x"), (None, None, None), (2, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    got = [(r.doc_id, r.ids, r.decoded) for r in encode_texts(df, PATH, decode=True).collect()]
    want = library.encode("one two", add_special_tokens=False)
    assert got == [(1, want.ids, "one</w> two</w>"), (None, [], ""), (2, [], "")]
    assert encode_texts(df, PATH).columns == ["doc_id", "text", "ids"]
    assert encode_texts(df.limit(0), PATH).count() == 0


def test_forgotten_words_are_encoded_again(own, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    monkeypatch.setattr(bpe, "PAIRS", 20)
    text = " ".join(f"word{k % 13} the {k}th" for k in range(200))
    assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
