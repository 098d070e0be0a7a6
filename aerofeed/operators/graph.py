"""Route-network analytics as iterative DataFrame jobs.

Airports are nodes and routes edges.  Each iteration is a join of the edge list with
the current node values followed by a grouped aggregate; lineage is cut with
``checkpoint()`` into the session's checkpoint folder every few iterations, so a lost
executor recomputes at most that many iterations.  Convergence is checked with one
scalar aggregate per round, never by collecting node values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed import session as SS
from aerofeed.functions import text as X


def route_edges(idx: DataFrame, distinct_aircraft: bool = True) -> DataFrame:
    """Directed edges ``src -> dst`` between different airports, weighted by distinct aircraft."""
    d = (idx.select(X.norm_code(F.col("dep_icao")).alias("src"), X.norm_code(F.col("arr_icao")).alias("dst"),
                    X.norm_code(F.col("hex")).alias("hex_n"))
         .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
                 & F.col("hex_n").isNotNull()))
    w = F.countDistinct("hex_n") if distinct_aircraft else F.count(F.lit(1))
    return d.groupBy("src", "dst").agg(w.cast("double").alias("weight"))


#: Name of the virtual node that gathers the rank of dangling airports.
SINK = "\u0000dangling"


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 400,
             rounds_per_action: int = 5, extrapolate: bool = True) -> DataFrame:
    """Weighted PageRank; dangling nodes spread their rank evenly.  Returns ``node``, ``rank``.

    rank(v) = (1 - d) / N + d * sum_{u -> v} rank(u) * w(u, v) / out(u) + d * dangling / N

    The dangling mass is carried by a virtual sink node: every dangling node sends its
    whole rank to the sink and the sink hands it out evenly on the next round.  A round
    is then one join of the (extended) edge list with the ranks and one grouped sum,
    with no global scalar, so ``rounds_per_action`` rounds are planned lazily and run
    as one job.  After each such group the ranks are checkpointed (cutting lineage) and
    compared with the previous checkpoint; it stops when the L1 change over the group
    falls below ``tol``, and raises ``RuntimeError`` if ``max_iter`` rounds do not suffice.  The fixed point is the stationary PageRank vector.

    With ``extrapolate``, every third checkpoint is replaced by an Aitken extrapolation
    of the last three (see :func:`_aitken`), which cuts the rounds needed at damping 0.85.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = SS.cut_lineage(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    real = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    dangling = (nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left_anti")
                .select(F.col("node").alias("src"), F.lit(SINK).alias("dst"), F.lit(1.0).alias("p")))
    spread = nodes.select(F.lit(SINK).alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p"))
    trans = SS.cut_lineage(real.unionByName(dangling).unionByName(spread))
    # Every node (and the sink) contributes a zero, so nodes without in-edges keep a row.
    zeros = SS.cut_lineage(nodes.select(F.col("node").alias("dst"), F.lit(0.0).alias("_c")).unionByName(
        nodes.sparkSession.range(1).select(F.lit(SINK).alias("dst"), F.lit(0.0).alias("_c"))))
    start_sink = float(dangling.count()) / n
    ranks = SS.cut_lineage(zeros.select(
        F.col("dst").alias("node"),
        F.when(F.col("dst") == SINK, F.lit(start_sink)).otherwise(F.lit(1.0 / n)).alias("rank")))
    base = (1.0 - damping) / n
    done = 0
    history: list[DataFrame] = [ranks]
    while True:
        if done >= max_iter:
            raise RuntimeError(f"ranks still change by more than {tol} after {done} rounds")
        current = ranks
        for _ in range(rounds_per_action):
            contrib = (trans.join(current.select(F.col("node").alias("src"), "rank"), "src")
                       .select("dst", (F.col("rank") * F.col("p")).alias("_c")))
            flow = contrib.unionByName(zeros).groupBy("dst").agg(F.sum("_c").alias("_in"))
            current = flow.select(
                F.col("dst").alias("node"),
                F.when(F.col("dst") == SINK, F.col("_in"))
                .otherwise(F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank"))
        done += rounds_per_action
        current = SS.cut_lineage(current)
        delta = (current.join(ranks.withColumnRenamed("rank", "_old"), "node").filter(F.col("node") != SINK)
                 .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
        ranks = current
        if delta is not None and delta < tol:
            break
        history.append(ranks)
        if extrapolate and len(history) == 3:
            ranks = SS.cut_lineage(_aitken(*history))
            history = [ranks]
    return ranks.filter(F.col("node") != SINK).select("node", "rank")


def _aitken(x0: DataFrame, x1: DataFrame, x2: DataFrame) -> DataFrame:
    """Aitken's delta-squared step on three equally spaced iterates, node by node.

    Where the last two differences shrink geometrically (ratio in (0, 1)), the limit of
    that geometric tail replaces the latest value; elsewhere the latest value is kept.
    Iteration continues from the result, so the fixed point is unchanged; only the
    number of rounds to reach it drops.
    """
    j = (x2.join(x1.withColumnRenamed("rank", "_r1"), "node").join(x0.withColumnRenamed("rank", "_r0"), "node"))
    d1 = F.col("_r1") - F.col("_r0")
    d2 = F.col("rank") - F.col("_r1")
    ratio = F.try_divide(d2, d1)  # null where a node no longer changes
    limit = F.col("rank") + F.try_divide(d2 * ratio, 1 - ratio)
    return j.select("node", F.when((ratio > 0) & (ratio < 0.99), limit).otherwise(F.col("rank")).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components, named by their smallest node.  Returns ``node``, ``component``.

    ``edges`` has ``src`` and ``dst`` (self-loops allowed, rows with a null are ignored).
    Two steps alternate: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows.  The rounds grow with the logarithm of the number of nodes,
    not with the length of paths; it ends when the links no longer change, which is when each
    node links straight to its component's smallest.
    """
    edges = SS.cut_lineage(edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
                           .distinct())
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    links = edges.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links, before = SS.cut_lineage(links.distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            return nodes.join(links.select(F.col("src").alias("node"), "dst"), "node", "left").select(
                "node", F.coalesce("dst", "node").alias("component"))
        before = state
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("_least"))
        links = (both.join(least, "src").filter("dst > src").select(F.col("dst").alias("src"),
                                                                    F.col("_least").alias("dst")).distinct())
        least = links.groupBy("src").agg(F.min("dst").alias("_least"))
        handed = links.join(least, "src")
        links = SS.cut_lineage(handed.select("src", F.col("_least").alias("dst"))
                               .union(handed.filter("dst <> _least").select("dst", "_least")).distinct())


def airport_rank(idx: DataFrame) -> DataFrame:
    """PageRank of airports over routes weighted by distinct aircraft."""
    return pagerank(route_edges(idx)).select(F.col("node").alias("airport"), "rank")


def route_components(idx: DataFrame) -> DataFrame:
    """Connected parts of the undirected route network, named by their smallest airport code."""
    d = (idx.select(X.norm_code(F.col("dep_icao")).alias("src"), X.norm_code(F.col("arr_icao")).alias("dst"))
         .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    comp = connected_components(d)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("airport"), "component", "size")
