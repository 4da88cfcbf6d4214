"""Several exact greedy merges per Spark round.

Why it is exact: for a module pair, delta = q12 - q1 - q2 <= 0 (merging never
raises the exit probability), and a merge changes q_sum by its own delta, so
q_sum never rises. A pair's dL depends on q_sum only through
plogp(q_sum + delta) - plogp(q_sum), whose derivative log2((q_sum+delta)/q_sum)
is <= 0; so while q_sum falls, the dL of every pair not touching a merged
module can only rise (while at least three modules remain, no pair can hit the
collapse branch). Hence, if the best pair inside a candidate set is strictly
below the smallest dL (rounded to 12 decimals) of all pairs outside it at the
start of the round, it is also the best pair overall; the set's pairs are
recomputed exactly after each merge.

Per graph the set is bounded: at most ``SET_LIMIT`` pairs of the lowest dL, taken
by cells of a histogram over dL and m1, plus every pair of those pairs' modules
that have at most ``DEGREE_LIMIT`` pairs. A module is complete when all its pairs
lie in the set. Outside pairs are compared by their full key (rounded dL, m1, m2),
so ties don't end a round. The replay runs per graph in ``applyInPandas`` on that
bounded set only.

``replay`` with ``certified=False`` gives up the order, not the code length: it goes
on with the set's own best pair even if an outside pair may be better. A pair is
known exactly while one of its ends is complete, so hubs take many neighbours in
one round.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import materialize, maybe_broadcast

SET_LIMIT = 32768
DEGREE_LIMIT = 64
CELLS = 256
TINY = 1e-12

# Output of the replay; the graph key keeps the type of the input's graph_id
# (bigint for stored graphs, string for graphs keyed by file path).
SIM_FIELDS = (
    "kind string, seq int, a bigint, b bigint, dl double, cl double, "
    "module bigint, n bigint, p double, w double, q double"
)
SIM_COLUMNS = ["graph_id"] + [c.split()[0] for c in SIM_FIELDS.split(", ")]


def candidate_sets(scored: DataFrame, cands: DataFrame, n_graphs: int) -> DataFrame:
    """Bounded per-graph pair sets with completeness flags and round scalars."""
    key = F.struct(F.round("dl", 12).alias("k"), "m1", "m2")
    best = scored.groupBy("graph_id").agg(
        F.min(key).alias("bk"), F.min("dl").alias("bdl"), F.min_by("dl", key).alias("chosen_dl"),
        F.min("m1").alias("low"), (F.max("m1") - F.min("m1") + 1).alias("width"),
    ).filter(F.col("chosen_dl") <= 0)
    best = maybe_broadcast(best, n_graphs)
    d = F.col("dl") - F.col("bdl")
    level = F.when(d <= TINY, F.lit(-1)).otherwise(
        F.least(F.lit(60), F.floor(F.log2(d / TINY)).cast("int"))
    )
    cell = F.floor((F.col("m1") - F.col("low")) * CELLS / F.col("width")).cast("int")
    tagged = scored.join(best, "graph_id").withColumn("bucket", level * CELLS + cell)
    hist = tagged.groupBy("graph_id", "bucket").agg(F.count(F.lit(1)).alias("cnt"), F.min(key).alias("first"))
    hist = hist.withColumn("cum", F.sum("cnt").over(Window.partitionBy("graph_id").orderBy("bucket")))
    inside = F.col("cum") <= SET_LIMIT
    lb = hist.groupBy("graph_id").agg(
        F.max(F.when(inside, F.col("bucket"))).alias("top_bucket"),
        F.min(F.when(~inside, F.col("first"))).alias("out"),
    )
    lb = maybe_broadcast(lb, n_graphs)
    core = tagged.join(lb, "graph_id").filter(
        (F.col("bucket") <= F.col("top_bucket"))
        | ((F.col("m1") == F.col("bk.m1")) & (F.col("m2") == F.col("bk.m2")))
    ).select("graph_id", "m1", "m2")
    core = materialize(core)
    bound = 2 * core.count()
    ends = F.explode(F.array("m1", "m2")).alias("module")
    inner = core.select("graph_id", ends).groupBy("graph_id", "module").agg(F.count(F.lit(1)).alias("inner"))
    inner = maybe_broadcast(inner, bound)
    degree = (
        cands.select("graph_id", ends).join(inner, ["graph_id", "module"])
        .groupBy("graph_id", "module").agg(F.count(F.lit(1)).alias("deg"), F.first("inner").alias("inner"))
    )
    complete = degree.filter((F.col("deg") <= DEGREE_LIMIT) | (F.col("deg") == F.col("inner")))
    complete = maybe_broadcast(complete.select("graph_id", "module", F.lit(True).alias("c")), bound)
    pairs = cands.join(
        maybe_broadcast(core.withColumn("core", F.lit(True)), bound), ["graph_id", "m1", "m2"], "left"
    )
    for k in "12":
        flag = complete.withColumnRenamed("module", f"m{k}").withColumnRenamed("c", f"c{k}")
        pairs = pairs.join(flag, ["graph_id", f"m{k}"], "left")
    pairs = pairs.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("core", "c1", "c2")})
    return (
        pairs.filter("core or c1 or c2").drop("core")
        .join(lb.select("graph_id", F.col("out.k").alias("out_k"), F.col("out.m1").alias("out_m1"),
                        F.col("out.m2").alias("out_m2")), "graph_id")
        .join(best.select("graph_id", F.col("bk.m1").alias("b1"), F.col("bk.m2").alias("b2")), "graph_id")
    )


def _plogp(x: float) -> float:
    return x * math.log2(x) if x > 0 else 0.0


def replay(pdf: pd.DataFrame, certified: bool = True) -> pd.DataFrame:
    """Greedy merges on one graph's candidate set; see the module docstring."""
    g = pdf["graph_id"].iloc[0]
    g = g.item() if hasattr(g, "item") else g
    row0 = pdf.iloc[0]
    q_sum, cl, prob_sum = float(row0.q_sum), float(row0.codelength), float(row0.prob_sum)
    n_vert, tau, mods = float(row0.n_vertices), float(row0.tau), int(row0.modules)
    outside = None if pd.isna(row0.out_k) else (float(row0.out_k), int(row0.out_m1), int(row0.out_m2))

    stats: dict[int, tuple] = {}
    flows: dict[int, dict[int, float]] = {}
    complete: set[int] = set()
    columns = ["m1", "m2", "w1221", "n1", "p1", "w1", "q1", "n2", "p2", "w2", "q2", "c1", "c2"]
    for m1, m2, w, n1, p1, w1, q1, n2, p2, w2, q2, c1, c2 in zip(*(pdf[c].tolist() for c in columns)):
        stats[m1], stats[m2] = (n1, p1, w1, q1), (n2, p2, w2, q2)
        flows.setdefault(m1, {})[m2] = w
        flows.setdefault(m2, {})[m1] = w
        complete.update(m for m, c in ((m1, c1), (m2, c2)) if c)

    def merged(a, b):
        (n1, p1, w1, _), (n2, p2, w2, _) = stats[a], stats[b]
        n, p, w = n1 + n2, p1 + p2, w1 + w2 - flows[a][b]
        tele = tau * (n_vert - n) / (n_vert - 1) * p if n_vert > 1 else 0.0
        return n, p, w, tele + (1 - tau) * w

    def delta(a, b):
        (_, p1, _, q1), (_, p2, _, q2) = stats[a], stats[b]
        _, p, _, q = merged(a, b)
        s = q_sum + q - q1 - q2
        if q <= 0 or s <= 0:
            return -prob_sum - cl
        return (_plogp(s) - _plogp(q_sum) - 2 * _plogp(q) + 2 * _plogp(q1) + 2 * _plogp(q2)
                + _plogp(p + q) - _plogp(p1 + q1) - _plogp(p2 + q2))

    def entry(a, b):
        a, b = min(a, b), max(a, b)
        return round(delta(a, b), 12), a, b

    def known(a, b):
        return certified or a in complete or b in complete

    # Keys in the heap are never above the present ones: a pair's dL only rises until
    # one of its modules merges, and then the pair gets a new entry.
    heap = [entry(a, b) for a in flows for b in flows[a] if a < b and known(a, b)]
    heapq.heapify(heap)
    out, parent, seq = [], {}, 0
    pick = (int(row0.b1), int(row0.b2))
    while pick:
        a, b = pick
        d, new = delta(a, b), merged(a, b)
        q_sum += new[3] - stats[a][3] - stats[b][3]
        cl += d
        mods -= 1
        seq += 1
        out.append((g, "merge", seq, a, b, d, cl, None, None, None, None, None))
        stats[a] = new
        parent[b] = a
        del stats[b], flows[a][b]
        for other, w in flows.pop(b).items():
            if other != a:
                del flows[other][b]
                flows[a][other] = flows[other][a] = flows[a].get(other, 0.0) + w
        if not (a in complete and b in complete):
            if certified:
                break
            complete.discard(a)
        if mods == 2:
            # The last two modules may collapse into one, which can lower their pair's dL.
            heap = []
        for other in flows[a]:
            if known(a, other):
                heapq.heappush(heap, entry(a, other))
        pick = None
        while heap and pick is None:
            key = heapq.heappop(heap)
            _, a, b = key
            if b not in flows.get(a, ()) or not known(a, b):
                continue
            now = entry(a, b)
            if now > key:
                heapq.heappush(heap, now)
            elif delta(a, b) > 0 or (certified and outside is not None and now >= outside):
                break
            else:
                pick = (a, b)

    def root(m):
        while m in parent:
            m = parent[m]
        return m

    for old in parent:
        out.append((g, "map", None, root(old), None, None, None, old, None, None, None, None))
    for m in {root(old) for old in parent}:
        n, p, w, q = stats[m]
        out.append((g, "stat", None, None, None, None, None, m, int(n), p, w, q))
    out.append((g, "state", seq, None, None, None, cl, None, mods, q_sum, None, None))
    return pd.DataFrame(out, columns=SIM_COLUMNS)


def run_replay(sets: DataFrame, certified: bool = True) -> DataFrame:
    """Replay per graph on its bounded set. The replay function travels with the
    task (pickled by value), so executors need only pandas."""
    from pyspark import cloudpickle
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    key_type = sets.schema["graph_id"].dataType.simpleString()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return replay(pdf, certified)

    return sets.groupBy("graph_id").applyInPandas(run, f"graph_id {key_type}, {SIM_FIELDS}")


def apply_renames(cands: DataFrame, mapping: DataFrame, new_stats: DataFrame, bound: int) -> DataFrame:
    """Candidates after a round: ends renamed old -> new, changed module stats replaced,
    pairs inside one module dropped and parallel pairs summed.

    mapping: graph_id, old, new; new_stats: graph_id, module, n, p, w, q.
    """
    mp = maybe_broadcast(mapping, bound)
    ns = maybe_broadcast(new_stats, bound)
    c = (
        cands.join(mp.select("graph_id", F.col("old").alias("m1"), F.col("new").alias("e1")),
                   ["graph_id", "m1"], "left")
        .join(mp.select("graph_id", F.col("old").alias("m2"), F.col("new").alias("e2")),
              ["graph_id", "m2"], "left")
        .withColumn("e1", F.coalesce("e1", "m1"))
        .withColumn("e2", F.coalesce("e2", "m2"))
        .filter(F.col("e1") != F.col("e2"))
    )
    for k in ("1", "2"):
        c = c.join(
            ns.select("graph_id", F.col("module").alias(f"e{k}"),
                      *[F.col(s).alias(f"{s}{k}_new") for s in "npwq"]),
            ["graph_id", f"e{k}"], "left",
        )
    s1 = {s: F.coalesce(F.col(f"{s}1_new"), F.col(f"{s}1")) for s in "npwq"}
    s2 = {s: F.coalesce(F.col(f"{s}2_new"), F.col(f"{s}2")) for s in "npwq"}
    first = F.col("e1") < F.col("e2")
    renamed = c.select(
        "graph_id",
        F.least("e1", "e2").alias("m1"), F.greatest("e1", "e2").alias("m2"), "w1221",
        *[F.when(first, s1[s]).otherwise(s2[s]).alias(f"{s}1") for s in "npwq"],
        *[F.when(first, s2[s]).otherwise(s1[s]).alias(f"{s}2") for s in "npwq"],
    )
    stats = ["n1", "p1", "w1", "q1", "n2", "p2", "w2", "q2"]
    return renamed.groupBy("graph_id", "m1", "m2").agg(
        F.sum("w1221").alias("w1221"), *[F.any_value(s).alias(s) for s in stats]
    )
