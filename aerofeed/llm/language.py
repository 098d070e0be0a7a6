"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter trigrams, weighted by TF-IDF and scaled to length one.  Each
language is learned as a few centroids, clustered by cosine, so that different kinds of text in
one language stay apart.  The most similar centroid names the language; a text is rejected if it
is much farther from all of them than texts of like length in the learned languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.columns import append_columns

RESULTS = "lang_pred string, score double, rejected boolean"
UNDETERMINED = "und"

_CELLS = 1 << 12
#: Blanks ASCII that is no letter; bytes of other characters stay.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 or 65 <= b <= 90 else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of lower-cased byte trigrams, hashed into cells; non-letters count as blanks."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" ", np.uint8)
    grams = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=_CELLS)


@dataclass
class LanguageModel:
    weights: np.ndarray  #: inverse document frequency of each cell
    centroids: np.ndarray  #: one row per cluster, of length one
    languages: list[str]  #: of each centroid
    limits: np.ndarray  #: similarity under which a text of 1, 2, 4, 8 ... trigrams is rejected

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """Language, similarity and whether the text is rejected, for each text."""
        if not texts or not self.languages:
            return [(UNDETERMINED, 0.0, False)] * len(texts)
        counts = np.array([trigram_counts(t) for t in texts], np.float32)
        limits = np.interp(np.log2(np.maximum(counts.sum(axis=1), 1)), np.arange(len(self.limits)), self.limits)
        near = _scaled(np.log1p(counts) * self.weights) @ self.centroids.T
        best = near.argmax(axis=1)
        return [(self.languages[k], float(min(1.0, max(0.0, row[k]))), bool(row[k] < limit))
                for k, row, limit in zip(best.tolist(), near, limits)]


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = 4000,
                  clusters: int = 3) -> LanguageModel:
    """Learn from at most about ``rows`` labelled texts, evenly many of each language.

    Copies of a text count once, and each language gives at least one text.  Rows without a text,
    a letter or a label teach nothing.  The sample is drawn by a hash of
    the text, so equal tables give equal models.  If nothing is left, the model knows no language:
    every text is ``und``, and those with a letter are not rejected.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    found = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"), F.min(draw).alias("least"))
    found = found.orderBy(F.desc("texts"), "lang").limit(rows).collect()
    if not found:
        return LanguageModel(np.ones(_CELLS, np.float32), np.empty((0, _CELLS), np.float32), [], np.zeros(1))
    each = max(1, rows // len(found))
    share = F.create_map(*[x for r in found for x in (F.lit(r.lang), F.lit(max(each / max(1, r.texts), r.least)))])
    sample = labelled.filter(draw <= share[F.col("lang")]).select("lang", "text").distinct().limit(2 * rows).collect()
    sample.sort(key=lambda r: (r.lang, r.text))
    tf = np.array([trigram_counts(r.text) for r in sample], np.float32)
    sizes = tf.sum(axis=1)
    tf = np.log1p(tf)
    weights = np.log((1 + len(tf)) / (1 + (tf > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _scaled(tf * weights)
    langs = np.array([r.lang for r in sample])
    centroids, names, near = [], [], np.zeros(len(sample))
    for lang in sorted(set(langs.tolist())):
        own = _clusters(vectors[langs == lang], clusters)
        near[langs == lang] = _similarity_to_others(vectors[langs == lang], own)
        centroids.extend(own)
        names.extend([lang] * len(own))
    return LanguageModel(weights, np.array(centroids, np.float32), names, _limits(sizes[near > 0], near[near > 0]))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, n: int) -> np.ndarray:
    """Centroids by cosine; each starts from the vector that the earlier ones describe worst."""
    centroids = _scaled(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(n, len(vectors)):
        worst = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[worst]])
    for _ in range(10):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = _scaled(np.array([vectors[own == k].mean(axis=0) if (own == k).any() else centroids[k]
                                      for k in range(len(centroids))]))
    return centroids


def _similarity_to_others(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Similarity of each vector to the nearest centroid, had the vector not been learned itself."""
    near = vectors @ centroids.T
    own = near.argmax(axis=1)
    for k in range(len(centroids)):
        members = vectors[own == k]
        near[own == k, k] = (members * _scaled(members.sum(axis=0) - members)).sum(axis=1)
    return near.max(axis=1)


def _limits(sizes: np.ndarray, near: np.ndarray, like: int = 200) -> np.ndarray:
    """Least similarity for texts of 1, 2, 4 ... trigrams: 0.7 of what all but one in a hundred
    learned texts of half to twice the length reach, or of the ``like`` nearest in length.

    A text shorter than these holds fewer of a language's trigrams; its limit falls with the root
    of the length.  Without texts to compare, nothing is rejected.
    """
    limits = np.zeros(32)
    for k in range(len(limits) if len(near) else 0):
        apart = np.abs(np.log2(sizes) - k)
        peers = np.argsort(apart, kind="stable")[:max(like, int((apart <= 1).sum()))]
        limits[k] = 0.7 * np.quantile(near[peers], 0.01) * min(1.0, 2 ** k / np.median(sizes[peers])) ** 0.5
    return limits


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (similarity, 0 to 1) and ``rejected`` to each row.

    A null text, or one without any letter, is ``und`` with score 0 and rejected.  Columns named
    like a result are replaced.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = spread.value

        def run(texts: list[str | None]) -> list[list]:
            found = [(UNDETERMINED, 0.0, True)] * len(texts)
            spoken = [k for k, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            for a in range(0, len(spoken), 500):
                part = spoken[a:a + 500]
                for k, made in zip(part, known.predict([texts[k] for k in part])):
                    found[k] = made
            return [[f[k] for f in found] for k in range(3)]
        return run

    return append_columns(docs, text_col, RESULTS, start)
