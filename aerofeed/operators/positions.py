"""Row numbering and positional selection without funnelling data into one task.

A window without ``partitionBy`` sorts the whole input in a single task, and a window
per key puts a hot key in one task.  These operators bound the rows any one window sees:

* :func:`with_row_index` numbers rows inside fixed-width *blocks* of the ordering key
  (at most ``block_size`` rows each), then adds each block's starting index, computed
  from per-block counts: running totals inside each group, then over one row per group.
* :func:`rows_at` keeps the first rows of each group with a
  ``row_number() <= k`` filter, which Spark plans as a partial per-task limit
  (``WindowGroupLimit``) before the shuffle, so a hot group sends at most ``k`` rows per
  task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per group up to which Spark plans a limit before the shuffle
#: (the default of ``spark.sql.optimizer.windowGroupLimitThreshold``).
EARLY_LIMIT = 1000


def with_row_index(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   block_size: int = 1_000_000, index_col: str = "row_index",
                   repeats: bool = False) -> DataFrame:
    """Zero-based index in ascending ``(*group_cols, order_col)`` order across all rows.

    ``order_col`` must be an integer column whose values are unique within each group
    (topic offsets are), which bounds a block to ``block_size`` rows.  With ``repeats``, rows may
    come more than once; one of each is kept.  Other columns are shuffled once.  The result does
    not depend on how the input is split or ordered.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    keyed = df.withColumn("_block", block)
    groups = list(group_cols)
    keys = [*groups, "_block"]
    rows = keyed.select(*keys, order_col)
    counts = (rows.distinct() if repeats else rows).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if groups:
        # Two levels of running totals: blocks inside each group (a window per group over
        # its block rows), then groups (one row per group, the only global ordering).
        inside = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_in_group", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        totals = counts.groupBy(*groups).agg(F.sum("_n").alias("_total"))
        before = Window.orderBy(*[F.col(c) for c in groups]).rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.withColumn("_group_start", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
        starts = (counts.join(totals, groups, "inner")
                  .select(*keys, (F.col("_group_start") + F.col("_in_group")).cast("long").alias("_start")))
    else:
        ordered = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(ordered), F.lit(0)).cast("long")).drop("_n")
    within = Window.partitionBy(*keys).orderBy(F.col(order_col))
    numbered = keyed.select("*", F.dense_rank().over(within).alias("_k"), F.lag(order_col).over(within).alias("_last"))
    numbered = numbered.filter(F.col("_last").isNull() | (F.col("_last") != F.col(order_col))).join(starts, keys, "inner")
    return numbered.withColumn(index_col, (F.col("_start") + F.col("_k") - 1).cast("long")).drop(
        "_block", "_start", "_k", "_last")


def rows_at(df: DataFrame, positions: Sequence[int], group_cols: Sequence[str | Column],
            order_cols: Sequence[str | Column], position_col: str = "position",
            bucket: Column | None = None) -> DataFrame:
    """Rows whose zero-based position within their group is listed in ``positions``.

    Repeated positions give the row once; negative positions or positions past the end
    of a group give nothing; an empty list gives no rows.  Spark limits groups before the
    shuffle only up to position ``EARLY_LIMIT``; beyond it, rows are numbered by ``bucket`` (see
    :func:`number_within`), if given, so that no task sorts a whole group.
    """
    wanted = sorted({int(p) for p in positions if int(p) >= 0})
    if not wanted:
        return df.withColumn(position_col, F.lit(None).cast("long")).limit(0)
    if bucket is not None and wanted[-1] >= EARLY_LIMIT:
        numbered = number_within(df.withColumn("_bucket", bucket), group_cols, order_cols, "_bucket", "_rn")
        return (numbered.filter((F.col("_rn") - 1).isin(wanted))
                .withColumn(position_col, F.col("_rn") - 1).drop("_rn", "_bucket"))
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    rn = F.row_number().over(w)
    return (df.withColumn("_rn", rn)
            .filter(F.col("_rn") <= F.lit(wanted[-1] + 1))
            .filter((F.col("_rn") - 1).isin(wanted))
            .withColumn(position_col, (F.col("_rn") - 1).cast("long"))
            .drop("_rn"))


def number_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], bucket_col: str,
                  out_col: str = "seq") -> DataFrame:
    """1-based row number per group in ``order_cols`` order, computed block-wise.

    ``bucket_col`` must be a non-decreasing function of the ordering (for example the
    hour of a time column).  Rows are numbered inside ``(group, bucket)`` windows and
    shifted by the number of rows in the group's earlier buckets, which come from one
    count row per bucket; no window ever holds a whole group.
    """
    g = list(group_cols)
    kb = [*g, bucket_col]
    counts = df.groupBy(*kb).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long")).drop("_n")
    w = Window.partitionBy(*kb).orderBy(*order_cols)
    return (df.join(starts, kb, "inner")
            .withColumn(out_col, (F.col("_start") + F.row_number().over(w)).cast("long"))
            .drop("_start"))


def first_per_batch(df: DataFrame, order_cols: Sequence[str], batch_col: str | None = None) -> DataFrame:
    """The first row of each batch in ``order_cols`` order; without ``batch_col``, of the whole frame.

    With a batch column this is a grouped ``min`` over a struct led by the order
    columns (map-side partial aggregation, one row per batch and task before the
    shuffle); without one it is a top-1 (``TakeOrderedAndProject``).  An empty input
    gives no row.
    """
    if batch_col is None:
        return df.orderBy(*order_cols).limit(1)
    others = [c for c in df.columns if c not in (*order_cols, batch_col)]
    first = F.min(F.struct(*[F.col(c) for c in (*order_cols, *others)]))
    return df.groupBy(batch_col).agg(first.alias("_first")).select(batch_col, "_first.*")
