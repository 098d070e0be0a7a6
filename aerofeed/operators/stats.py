"""Exact order statistics that scale: a histogram pass narrows each group to one bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, group_cols: Sequence[str], value_col: str, q: float,
                   resolution: float = 1.0, out_col: str = "quantile") -> DataFrame:
    """Exact value at rank ``ceil(q * n)`` (1-based, ascending) of ``value_col`` per group.

    ``q = 0.5`` gives the lower median.  Instead of sorting a whole group in one task,
    values are first counted per bucket of width ``resolution``; the running counts pick
    the one bucket holding the wanted rank, and only the distinct values of that bucket are
    ordered, each with its number of rows.  NULL values are ignored.
    """
    g = list(group_cols)
    vals = df.filter(F.col(value_col).isNotNull()).select(*g, value_col) \
        .withColumn("_b", F.floor(F.col(value_col) / F.lit(resolution)).cast("long"))
    hist = vals.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("_b")
    hist = (hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy(*g)))
            .withColumn("_rank", F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1)).cast("long"))
            .filter((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_cum") >= F.col("_rank")))
            .select(*g, "_b", (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_r")))
    inside = vals.join(hist, [*g, "_b"], "inner").groupBy(*g, "_r", value_col).agg(F.count(F.lit(1)).alias("_c"))
    wr = Window.partitionBy(*g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    return (inside.withColumn("_cum", F.sum("_c").over(wr))
            .filter((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_cum") >= F.col("_r")))
            .select(*g, F.col(value_col).alias(out_col)))
