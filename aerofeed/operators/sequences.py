"""Consecutive-row logic (gaps, previous row, sessions) that stays parallel under skew.

A plain ``lag`` over ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task; a transponder address shared by thousands of aircraft, or one busy topic
partition, would then run in a single task.  The helpers here split each key's ordering
into fixed-width *blocks* of the ordering column, work inside ``(key, block)`` windows,
and stitch neighbouring blocks together through one small summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofeed.session import cut_lineage

#: Rows of one key and bucket that a task sorts at a time; a busier bucket is split.
BUCKET_ROWS = 1_000_000


def split_crowded(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], bucket_col: str,
                  most_rows: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Split the buckets in which one key has over ``most_rows`` rows (``BUCKET_ROWS`` by default).

    ``bucket_col`` becomes a pair of the bucket and a part of it, still non-decreasing in
    ``order_cols`` for each key.  Parts are ranges of the order itself, so even rows of one second
    are spread over tasks; each holds about ``most_rows`` rows or fewer.  Only the rows of crowded
    buckets are shuffled and stored for it.  Buckets are counted in ``counted``, if given: a frame
    that is cheaper to compute and has the same buckets with at least as many rows.
    """
    most_rows = most_rows or BUCKET_ROWS
    kb = [*key_cols, bucket_col]
    sizes = (df if counted is None else counted).groupBy(*kb).agg(F.count(F.lit(1)).alias("_n"))
    crowded = cut_lineage(sizes.filter(F.col("_n") > most_rows))
    rows = crowded.agg(F.sum("_n")).first()[0]

    def in_parts(part):
        return F.struct(F.col(bucket_col).alias("bucket"), part.cast("int").alias("part"))

    if not rows:
        return df.withColumn(bucket_col, in_parts(F.lit(0)))
    crowded = crowded.select(*kb)
    ranges = df.join(crowded, kb, "left_semi").repartitionByRange(2 * rows // most_rows + 1, *kb, *order_cols)
    # Sampled bounds may differ when a range shuffle is repeated; stored rows keep their part.
    parts = cut_lineage(ranges.withColumn(bucket_col, in_parts(F.spark_partition_id())))
    return df.join(crowded, kb, "left_anti").withColumn(bucket_col, in_parts(F.lit(0))).unionByName(parts)


def offset_gaps(df: DataFrame, group_cols: Sequence[str], col: str, block_size: int = 1_000_000) -> DataFrame:
    """Runs of integers missing between the lowest and highest value of ``col`` per group.

    Returns ``group_cols`` plus ``from_value`` and ``to_value`` (both inclusive).  ``df``
    may hold repeated values; they do not create gaps.
    """
    g = list(group_cols)
    vals = df.select(*g, col).withColumn("_block", F.floor(F.col(col) / F.lit(block_size)).cast("long"))
    # Inside a block: next present value.
    w_in = Window.partitionBy(*g, "_block").orderBy(col)
    inner = (vals.distinct()
             .withColumn("_next", F.lead(col).over(w_in))
             .filter(F.col("_next") - F.col(col) > 1)
             .select(*g, (F.col(col) + 1).alias("from_value"), (F.col("_next") - 1).alias("to_value")))
    # Across blocks: highest value of a block against the lowest of the next non-empty block.
    blocks = vals.groupBy(*g, "_block").agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    w_b = Window.partitionBy(*g).orderBy("_block")
    across = (blocks.withColumn("_next_lo", F.lead("_lo").over(w_b))
              .filter(F.col("_next_lo") - F.col("_hi") > 1)
              .select(*g, (F.col("_hi") + 1).alias("from_value"), (F.col("_next_lo") - 1).alias("to_value")))
    return inner.unionByName(across)


def with_previous(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], carry: Sequence[str],
                  bucket_col: str, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the values of the previous row of the same key.

    Rows are ordered by ``order_cols``; ``bucket_col`` must be a coarse, non-decreasing
    function of that order (for example the hour of the first order column).  Rows are
    paired inside ``(key, bucket)`` windows; the first row of a bucket is paired with the
    last row of the key's previous non-empty bucket, found through one summary row per
    bucket.  The first row of a key gets NULLs.
    """
    keys = list(key_cols)
    kb = [*keys, bucket_col]
    w_in = Window.partitionBy(*kb).orderBy(*order_cols)
    staged = df
    for c in carry:
        staged = staged.withColumn(prefix + c, F.lag(c).over(w_in))
    staged = staged.withColumn("_first_in_bucket", F.row_number().over(w_in) == 1)
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.struct(*order_cols))
    per_bucket = df.groupBy(*kb).agg(last.alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy(bucket_col)
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(w_b)).drop("_last")
    joined = staged.join(per_bucket, kb, "left")
    for c in carry:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_first_in_bucket"), F.col("_prev_last." + c)).otherwise(F.col(prefix + c)))
    return joined.drop("_first_in_bucket", "_prev_last")


def running_count(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], flag_col: str,
                  bucket_col: str, out_col: str) -> DataFrame:
    """Add how many rows of the same key, up to this one in ``order_cols`` order, have ``flag_col`` set.

    The order must be strict, and ``bucket_col`` a coarse, non-decreasing function of it.  Rows are
    counted inside ``(key, bucket)`` windows, on top of the counts of the key's earlier buckets.
    """
    keys = list(key_cols)
    kb = [*keys, bucket_col]
    flag = F.col(flag_col).cast("long")
    before = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    base = (df.groupBy(*kb).agg(F.sum(flag).alias("_n"))
            .select(*kb, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")))
    so_far = Window.partitionBy(*kb).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(base, kb, "inner").withColumn(out_col, F.col("_base") + F.sum(flag).over(so_far)).drop("_base")


def sessions(df: DataFrame, key_cols: Sequence[str], time_col: str, gap: int, bucket_width: int = 3600,
             count_col: str | None = None) -> DataFrame:
    """Split each key's times into sessions separated by more than ``gap``.

    ``df`` holds ``(key, time)`` rows with an optional ``count_col`` weight.  Rows of
    equal time are summed first (a partial aggregate), which bounds a bucket of width
    ``bucket_width`` seconds to that many rows whatever the key's volume.  Returns one
    row per session: ``key_cols``, ``session_no`` (from 1 in time order), ``start``,
    ``end`` and ``rows`` (the summed weight).
    """
    keys = list(key_cols)
    weight = F.col(count_col) if count_col else F.lit(1).cast("long")
    # Equal times always share a session; collapsing them first makes the order strict,
    # so the pairing and the running count below agree on it.
    base = (df.groupBy(*keys, F.col(time_col).alias("_t")).agg(F.sum(weight).alias("_w"))
            .withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_width)).cast("long")))
    paired = with_previous(base, keys, ["_t"], ["_t"], "_bucket", prefix="_p")
    starts = paired.withColumn("_start", F.col("_p_t").isNull() | (F.col("_t") - F.col("_p_t") > F.lit(gap)))
    numbered = running_count(starts, keys, ["_t"], "_start", "_bucket", "session_no")
    return numbered.groupBy(*keys, "session_no").agg(
        F.min("_t").alias("start"), F.max("_t").alias("end"), F.sum("_w").alias("rows"))
