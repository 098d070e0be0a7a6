"""Find near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are searched through an inverted index on their bytes and the bytes'
positions.  Fingerprints that differ in at most ``max_bits`` bits share all but as many of
their eight positional bytes, so each such pair meets in a list of at least one of a few
groups of four positions.  Pairs from these lists are kept if enough positional bytes are
equal, then verified bit by bit.

Lists that many fingerprints share are not paired.  Their members are linked through the
fingerprints between them instead, which costs a fixed number of rows each and finds the
same components.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerofeed.llm.columns import append_columns
from aerofeed.operators.graph import connected_components
from aerofeed.session import cut_lineage

#: Fingerprints in a list up to which its pairs are compared.
PAIRED = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's lower-cased word shingles; 0 if it has no words.

    Each shingle counts as often as it occurs.  A bit is set if more than half of the
    shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = list(accumulate(len(w) + 1 for w in words))
    starts, ends = [0, *after], after[min(shingle_words, len(words)) - 1:]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, ends)), "<u8", len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits (0 to 4) are linked;
    ``component_id`` is the smallest id reachable over links.  A null text counts as empty.
    A null id is kept, but never names a component unless all its ids are null.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")

    def start():
        def run(texts: list[str | None]) -> list[list[int]]:
            return [np.array([fingerprint(t, shingle_words) for t in texts], "<u8").view("<i8")]
        return run

    marked = append_columns(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text",
                            "fp bigint", start)
    marked = cut_lineage(marked.select("_id", "fp"))
    groups = marked.groupBy("fp").agg(F.min("_id").alias("first"))
    links = similar_fingerprints(groups.select("fp"), max_bits)
    component = connected_components(links)
    groups = groups.join(component.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    first = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(first, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0"))
                                           .alias("fingerprint"), "component_id")


def similar_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``src``, ``dst`` that connect all distinct fingerprints (``fp``) within ``max_bits`` of each other."""
    masks = F.array(*[F.lit(_signed(sum(0xFF << 8 * p for p in group))) for group in position_groups(max_bits)])
    lists = fps.select("fp", F.posexplode(masks).alias("positions", "mask")).select(
        "fp", "positions", F.col("fp").bitwiseAND(F.col("mask")).alias("bytes"))
    key = ["positions", "bytes"]
    sizes = lists.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    lists = cut_lineage(lists.join(sizes, key))

    short = lists.filter(F.col("n") <= PAIRED)
    differ = F.col("src").bitwiseXOR(F.col("dst"))
    equal_bytes = sum(F.when(differ.bitwiseAND(F.lit(_signed(0xFF << 8 * p))) == 0, 1).otherwise(0) for p in range(8))
    pairs = (short.select(*key, F.col("fp").alias("src")).join(short.select(*key, F.col("fp").alias("dst")), key)
             .filter("src < dst").filter(equal_bytes >= 8 - max_bits).filter(F.bit_count(differ) <= max_bits)
             .select("src", "dst").distinct())

    # Between two fingerprints lies one that is within half the distance of both.
    crowded = lists.filter(F.col("n") > PAIRED).select("fp").distinct()
    near = max_bits // 2
    flips = F.array(*[F.struct(F.lit(_signed(sum(1 << b for b in bits))).alias("flip"), F.lit(n <= near).alias("home"))
                      for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), n)])
    between = (crowded.select("fp", F.explode(flips).alias("f"))
               .groupBy(F.col("fp").bitwiseXOR(F.col("f.flip")).alias("middle"))
               .agg(F.min(F.when(F.col("f.home"), F.col("fp"))).alias("dst"), F.collect_set("fp").alias("all"))
               .filter((F.size("all") > 1) & F.col("dst").isNotNull()))
    return pairs.union(between.select(F.explode("all").alias("src"), "dst").filter("src <> dst").distinct())


def position_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Groups of four byte positions, one of which avoids any ``max_bits`` positions."""
    open_cases = set(combinations(range(8), max_bits))
    groups = []
    while open_cases:
        best = max(combinations(range(8), 4), key=lambda g: sum(not set(g) & set(c) for c in open_cases))
        groups.append(best)
        open_cases = {c for c in open_cases if set(best) & set(c)}
    return groups


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
