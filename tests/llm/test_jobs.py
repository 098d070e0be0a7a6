"""The ready-made text jobs against plain Python over the small tables with odd rows."""

import base64
import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest

from aerofeed.llm import jobs
from tests.llm.test_centroids import plain_clusters
from tests.llm.test_infill import plain_form
from tests.llm.test_personal_data import PLAIN, plain_spans


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def read(folder, name, *columns):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=list(columns)).to_pylist()
    return [tuple(r[c] for c in columns) for r in rows]


def same_rows(df, want, *columns):
    assert sorted((tuple(r) for r in df.select(*columns).collect()), key=repr) == sorted(want, key=repr)


def test_clustered_vectors(spark, odd):
    rows = [(*r, None) for r in read(odd, "embeddings", "vec_id", "embedding")]
    vectors, centres = plain_clusters(rows, 64, 16, 3)
    inertia = [sum(d for _, c, d in vectors if c == k) for k in range(16)]
    want = [(i, c, d, inertia[c], sum(inertia), sha(",".join(map(str, centres[c])))) for i, c, d in vectors]
    same_rows(jobs.clustered_vectors(spark, odd), want, "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
              "centroid_sha256")


def test_infill_texts(spark, odd):
    want = []
    for doc_id, text in read(odd, "documents", "doc_id", "text"):
        n, form, prefix, middle, output = plain_form("" if doc_id is None else doc_id, text or "")
        want.append((doc_id, n, form, prefix, middle, sha(output), sha(text or "")))
    same_rows(jobs.infill_texts(spark, odd), want, "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
              "restored_sha256")


def test_personal_data(spark, odd):
    want = []
    for doc_id, text in read(odd, "documents", "doc_id", "text"):
        spans = plain_spans(text or "")
        counts = [sum(kind == k for k, _, _ in spans) for kind in PLAIN]
        want.append((doc_id, *counts, sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))))
    done = jobs.personal_data(spark, odd)
    same_rows(done, want, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    for r in done.collect():
        plain = [s for s in r.spans.split(",") if s.split(":")[0] in PLAIN]
        assert sha(",".join(plain)) == r.base_sha256


def test_benchmark_leaks(spark, odd):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in read(odd, "benchmark", "item_id", "text"):
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    want = []
    for doc_id, text in read(odd, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        listed = ",".join(sorted(str(i) for i in items if i is not None))
        want.append((doc_id, len(own), len(hit), len(items), sha(listed), bool(hit)))
    same_rows(jobs.benchmark_leaks(spark, odd), want, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_text_statistics(spark, odd):
    want = []
    for doc_id, text in read(odd, "documents", "doc_id", "text"):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines, repeated = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)], set()
        places = {}
        for k in range(len(own) - 4):
            places.setdefault(tuple(own[k:k + 5]), []).append(k)
        for starts in places.values():
            if len(starts) > 1:
                repeated |= {k + j for k in starts for j in range(5)}
        want.append((doc_id, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                     len(repeated), len(own) < 10 or 100 * len(repeated) > 20 * len(own)))
    done = jobs.document_quality(spark, odd)
    same_rows(done, want, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert done.filter("base_failed and kept").isEmpty()


def test_archived_pages(spark, odd):
    pages = read(odd, "pages", "page_id", "html")
    if len({i for i, _ in pages}) < len(pages):
        pytest.skip("pages share ids")
    last = {}
    for page_id, html in pages:
        last[html or ""] = max(last.get(html or "", page_id), page_id)
    want = []
    for page_id, html in pages:
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        own = last[html or ""] == page_id
        want.append((page_id, len((html or "").encode()), digest, "response" if own else "revisit", None if own else last[html or ""]))
    same_rows(jobs.archived_pages(spark, odd), want, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def test_conversation_digests(spark, odd):
    turns = spark.read.parquet(os.path.join(odd, "conversations.parquet"))
    by_conversation = {}
    for conv_id, turn, role, text in read(odd, "conversations", "conv_id", "turn", "role", "text"):
        by_conversation.setdefault(conv_id, []).append((turn, role, text or ""))
    whole = {k: sorted(v) for k, v in by_conversation.items()
             if all(t is not None and r is not None for t, r, _ in v) and len({t for t, _, _ in v}) == len(v)}
    want = []
    for conv_id, own in whole.items():
        learned = "".join(text for _, role, text in own if role == "assistant")
        want.append((conv_id, len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in own)), len(learned), sha(learned)))
    got = [tuple(r) for r in jobs.conversation_digests(turns).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256").collect() if r.conv_id in whole]
    assert want and sorted(got) == sorted(want)
