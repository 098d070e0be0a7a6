"""Quality rules: text statistics, and outliers among them by robust estimates.

Statistics of the texts of one language and source form a cloud.  Its centre and shape are
estimated from the half of the texts that lie closest together (minimum covariance
determinant): starting from medians, the estimate alternates between picking the closest half
and taking mean and covariance of it.  A text is an outlier if its Mahalanobis distance from
the centre is too large.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from aerofeed.llm.columns import append_columns
from aerofeed.session import cut_lineage

RESULTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_SYMBOLS = b"#*$%&|<>"


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated 5-word windows."""
    text = text or ""
    data = text.encode()
    words = data.split()
    blank = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(distinct := set(windows)) < len(windows):
        seen, again = set(), set()
        for w in windows:
            (again if w in seen else seen).add(w)
        covered = 0  # words up to here are counted
        for k, w in enumerate(windows):
            if w in again:
                repeated += k + 5 - max(k, covered)
                covered = k + 5
    del distinct
    return (len(words), len(text) - blank, len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def add_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the statistics above to each row; a null text has none of anything."""
    def start():
        return lambda texts: list(zip(*map(text_statistics, texts))) or [[]] * 5

    return append_columns(docs, text_col, RESULTS, start)


#: What is compared: transformed so that ordinary texts scatter evenly, each with the least
#: standard deviation that it is taken to have.  These are about as wide as good prose scatters,
#: or wider.  Good prose has no symbols at all; one in a text of ten words stays within three deviations.
FEATURES = {"length": ("log1p(n_words)", 1.0), "word_size": ("log(greatest(word_chars, 1) / greatest(n_words, 1))", 0.25),
            "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.05),
            "lines": ("log1p(n_dup_lines)", 1.0), "repeats": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.2)}
#: Of normally scattered texts, one in a thousand is farther from the centre: the root of the
#: 0.999 quantile of chi-square with as many degrees of freedom as there are features.
CUTOFF = 4.53


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  cutoff: float = CUTOFF, least_group: int = 200, steps: int = 5) -> DataFrame:
    """Add statistics, ``base_failed``, ``distance`` and ``kept`` to each row.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated windows.
    ``kept`` is false for these and for texts over ``cutoff`` from their group's centre.  Texts
    that fail the base rules do not shape the estimates.  Sources with under ``least_group``
    other texts join the small sources of their language, then of all languages; that last group
    is judged at any size.  ``distance`` is null only where no text of a group passes the base
    rules.  Null languages and sources are groups of their own.  Each of ``steps`` rounds reads
    the statistics of all texts.
    """
    stats = add_statistics(docs, text_col)
    made = {"base_failed", "distance", "kept"}
    rest = [c for c in stats.columns if c.lower() not in made]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    lang, source = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in (lang_col, source_col))
    stats = stats.select(F.struct(*[F.col(f"`{c}`") for c in rest if c != text_col]).alias("row"), failed.alias("failed"),
                         F.array(*[F.expr(e).cast("double") for e, _ in FEATURES.values()]).alias("x"),
                         lang.alias("g1"), source.alias("g2"))
    stats = _grouped(cut_lineage(stats), least_group)
    good = stats.filter("not failed").select("g1", "g2", "x")
    n = len(FEATURES)
    middle = F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(n)])
    floor = np.diag([1 / sd ** 2 for _, sd in FEATURES.values()]).ravel().tolist()
    fits = good.groupBy("g1", "g2").agg(middle.alias("centre")).withColumn("inverse", F.array(*map(F.lit, floor)))
    for _ in range(steps):
        near = good.join(fits, ["g1", "g2"]).select("g1", "g2", "x", _distance(n).alias("d"))
        half = near.groupBy("g1", "g2").agg(F.percentile_approx("d", 0.5, 1000).alias("most"))
        moments = [F.avg(F.col("x")[i]) for i in range(n)] + [F.covar_pop(F.col("x")[i], F.col("x")[j])
                                                              for i, j in combinations_with_replacement(range(n), 2)]
        core = near.join(half, ["g1", "g2"]).filter("d <= most").groupBy("g1", "g2").agg(F.array(*moments).alias("m"))
        fits = cut_lineage(core.select("g1", "g2", F.slice("m", 1, n).alias("centre"),
                                       _inverse(F.slice("m", n + 1, n * n)).alias("inverse")))
    done = stats.join(fits, ["g1", "g2"], "left").withColumn("distance", F.sqrt(_distance(n)))
    return done.select("row.*", F.col("failed").alias("base_failed"), "distance",
                       (~F.col("failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"))


def _grouped(stats: DataFrame, least: int) -> DataFrame:
    """Widen groups with too few texts: first over sources, then over languages."""
    for wider in ({"g2": F.lit("\1")}, {"g1": F.lit("\1"), "g2": F.lit("\1")}):
        sizes = stats.filter("not failed").groupBy("g1", "g2").agg(F.count(F.lit(1)).alias("size"))
        stats = stats.join(sizes, ["g1", "g2"], "left")
        small = F.coalesce("size", F.lit(0)) < least
        stats = stats.withColumns({c: F.when(small, wider.get(c, F.col(c))).otherwise(F.col(c)) for c in ("g1", "g2")})
        stats = stats.drop("size")
    return stats


def _distance(n: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(n)]
    return sum(gap[i] * gap[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n))


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(upper: pd.Series) -> pd.Series:
    """Inverse covariances from their upper halves, widened to what the central half of a normal
    distribution leaves out, and by the least deviations."""
    n = len(FEATURES)
    least = np.diag([sd ** 2 for _, sd in FEATURES.values()])

    def one(values: np.ndarray) -> list[float]:
        cov = np.zeros((n, n))
        cov[np.triu_indices(n)] = values
        cov = cov + cov.T - np.diag(np.diag(cov))
        return np.linalg.inv(2.0 * cov + least).ravel().tolist()
    return upper.map(one)
