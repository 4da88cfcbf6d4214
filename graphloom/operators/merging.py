"""Map-equation clustering by module merging, for all graphs in the same jobs.

Loop state, kept as DataFrames:

* candidates – one row per pair of modules joined by flow (m1 < m2) with the
  summed flow both ways (w1221) and both modules' statistics, so that a round
  needs no join with the module table;
* graph state – one row per graph: vertex count, tau, prob_sum, q_sum, the
  code length, the summed module terms, module count, merges and an active flag.

``exact`` mode gives the result of merging, per graph, the single pair with the
smallest code-length change at a time (ordered by dL rounded to 12 decimals, then
m1, m2) while it is <= 0; a round applies as many of these merges as are proven to
come next. ``batch`` mode applies greedy merges within a bounded set of pairs per
graph without that proof, so it needs fewer rounds. ``mutual`` mode merges every
pair that is the best choice of both of its modules; if all of them together would
raise the code length, it merges those with the largest gain only. Once such rounds
merge few modules (a hub takes one neighbour a round), it goes on as ``batch``.
Graphs stop independently; the rows of a finished graph leave the candidate table.
Graphs whose pairs fit into a task are merged there to the end in one round, see
``small_graphs``: in exact order, after their mutual rounds in ``mutual`` mode.

Every round is written as tables below ``state_dir`` and read back, which cuts the
lineage and lets a stopped run resume from the last committed round.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.functions.formulas import module_term, plogp
from graphloom.operators import certified as certified_sets
from graphloom.operators import small_graphs
from graphloom.operators.mapeq import best_key, with_delta
from graphloom.session import cut_lineage, materialize, maybe_broadcast, scratch_path

STATS = ["n1", "p1", "w1", "q1", "n2", "p2", "w2", "q2"]
CAND_COLUMNS = ["graph_id", "m1", "m2", "w1221", *STATS]
STATE_COLUMNS = [
    "graph_id", "n_vertices", "tau", "prob_sum", "q_sum", "codelength",
    "terms", "modules", "merges", "active",
]
TRACE_COLUMNS = ["graph_id", "round", "m1", "m2", "dl", "codelength"]

# ``mutual`` mode goes on as ``batch`` once a round merges a smaller share of the modules.
MUTUAL_SHARE = 0.1


@dataclass
class MergeResult:
    trace: DataFrame      # graph_id, round, m1, m2, dl, codelength (round 0 = start)
    merges: DataFrame     # graph_id, m1, m2: m2 merged into m1
    state: DataFrame      # final graph state


def initial_state(codelengths: DataFrame, params: DataFrame) -> DataFrame:
    """Graph state from the start code length table and graph parameters."""
    return codelengths.join(params.select("graph_id", "n_vertices", F.col("tele").alias("tau")),
                            "graph_id").select(
        "graph_id", "n_vertices", "tau", "prob_sum", "q_sum", "codelength", "terms",
        "modules", F.lit(0).cast("int").alias("merges"), F.lit(True).alias("active"),
    )


def _apply_many(cands: DataFrame, merges: DataFrame) -> DataFrame:
    """Candidates after merging disjoint pairs (b into a) of any number per graph."""
    mapping = merges.select(
        "graph_id", F.explode(F.array(F.col("a"), F.col("b"))).alias("old"),
        "a", "n12", "p12", "w12", F.col("q12_m").alias("q12"),
    )

    def end(k: str) -> DataFrame:
        return mapping.select(
            "graph_id", F.col("old").alias(f"m{k}"), F.col("a").alias(f"new{k}"),
            *[F.col(f"{s}12").alias(f"{s}{k}_m") for s in "npwq"],
        )

    c = cands.join(end("1"), ["graph_id", "m1"], "left").join(end("2"), ["graph_id", "m2"], "left")
    e1 = F.coalesce(F.col("new1"), F.col("m1"))
    e2 = F.coalesce(F.col("new2"), F.col("m2"))
    s1 = {s: F.coalesce(F.col(f"{s}1_m"), F.col(f"{s}1")) for s in "npwq"}
    s2 = {s: F.coalesce(F.col(f"{s}2_m"), F.col(f"{s}2")) for s in "npwq"}
    first = e1 < e2
    renamed = c.filter(e1 != e2).select(
        "graph_id",
        F.least(e1, e2).alias("m1"), F.greatest(e1, e2).alias("m2"), "w1221",
        *[F.when(first, s1[s]).otherwise(s2[s]).alias(f"{s}1") for s in "npwq"],
        *[F.when(first, s2[s]).otherwise(s1[s]).alias(f"{s}2") for s in "npwq"],
    )
    return renamed.groupBy("graph_id", "m1", "m2").agg(
        F.sum("w1221").alias("w1221"), *[F.any_value(s).alias(s) for s in STATS]
    )


class _StateStore:
    """Loop state as tables under one folder. Each attempt at a round writes a folder of
    its own, and the commit names it, so what a stopped run left behind is never read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.folders = self._committed()

    def _committed(self) -> list[str]:
        try:
            rows = self.spark.read.parquet(f"{self.path}/commits").select("round", "folder").collect()
        except AnalysisException:
            return []
        return [r.folder for r in sorted(rows, key=lambda r: r["round"])]

    def save(self, cands: DataFrame, state: DataFrame, trace: DataFrame) -> tuple:
        folder = f"r{len(self.folders):08d}-{uuid.uuid4().hex}"
        base = f"{self.path}/{folder}"
        cands.write.parquet(f"{base}/candidates")
        state.write.parquet(f"{base}/state")
        trace.write.parquet(f"{base}/trace")
        commit = self.spark.range(1).select(F.lit(len(self.folders)).alias("round"), F.lit(folder).alias("folder"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        self.folders.append(folder)
        return self.load()

    def load(self) -> tuple:
        base = f"{self.path}/{self.folders[-1]}"
        return (self.spark.read.parquet(f"{base}/candidates"),
                self.spark.read.parquet(f"{base}/state"))

    def trace(self) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{f}/trace" for f in self.folders))


def greedy_merge(
    cands: DataFrame,
    state: DataFrame,
    *,
    mode: str = "exact",
    max_rounds: int | None = None,
    state_dir: str | None = None,
) -> MergeResult:
    """Run merging rounds until no graph has a pair with dL <= 0.

    cands: CAND_COLUMNS; state: STATE_COLUMNS (see ``initial_state``). With
    ``state_dir`` naming the folder of an earlier, stopped run, the run resumes.
    """
    spark = cands.sparkSession
    store = _StateStore(spark, state_dir or scratch_path(spark, "merge-state"))
    n_graphs = state.count()
    if not store.folders:
        start_trace = state.filter("active").select(
            "graph_id", F.lit(0).alias("round"), F.lit(None).cast("bigint").alias("m1"),
            F.lit(None).cast("bigint").alias("m2"), F.lit(None).cast("double").alias("dl"),
            "codelength",
        )
        cands, state = store.save(cands.select(*CAND_COLUMNS), state.select(*STATE_COLUMNS), start_trace)
    else:
        cands, state = store.load()
    while max_rounds is None or len(store.folders) <= max_rounds:
        live = maybe_broadcast(
            state.filter("active").select(
                "graph_id", "q_sum", "codelength", "prob_sum", "n_vertices", "tau",
                "terms", "modules",
            ),
            n_graphs,
        )
        step = _whole_graphs(cands, state, live, mode == "mutual")
        joined = step is None
        if joined:
            scored = materialize(with_delta(cands, live))
            if mode == "mutual":
                step = _mutual_round(scored, cands, state)
            else:
                step = _set_round(scored, cands, state, live, n_graphs, certified=mode == "exact")
            scored.unpersist()
        if step is None:
            break
        new_cands, new_state, trace_rows, held = step
        before = state.filter("active").agg(F.sum("modules")).first()[0]
        cands, state = store.save(new_cands, new_state, trace_rows)
        if mode == "mutual" and joined and held.count() < MUTUAL_SHARE * before:
            mode = "batch"
        held.unpersist()
    trace = store.trace().select(*TRACE_COLUMNS)
    merges = trace.filter(F.col("round") > 0).select("graph_id", "m1", "m2")
    return MergeResult(trace=trace, merges=merges, state=state)


def _mutual_rounds(pairs: DataFrame) -> int:
    """Number of the first round that merges less than ``MUTUAL_SHARE`` of the modules of all graphs together."""
    limit = 16
    while True:
        sizes = small_graphs.mutual_sizes(pairs, limit).groupBy("round").agg(F.sum("merges").alias("k"), F.sum("modules").alias("n"))
        few = sizes.filter(F.col("k") < MUTUAL_SHARE * F.col("n")).agg(F.min("round")).first()[0]
        if few:
            return few
        limit *= 4


def _whole_graphs(cands, state, live, mutual):
    """All merges of the graphs that fit into a task; None when there is none."""
    small, n_small, _ = small_graphs.small_and_large(cands.select("graph_id", "m1", "m2"))
    if not n_small:
        return None
    pairs = cands.join(small, "graph_id", "left_semi").join(live, "graph_id")
    done = cut_lineage(small_graphs.merged(pairs, _mutual_rounds(pairs) if mutual else 0))
    trace_rows = done.join(state.select("graph_id", F.col("merges").alias("before")), "graph_id").select(
        "graph_id", (F.col("before") + F.col("seq")).cast("int").alias("round"),
        F.col("a").alias("m1"), F.col("b").alias("m2"), "dl", F.col("cl").alias("codelength"),
    )
    ends = done.groupBy("graph_id").agg(F.max(F.struct("seq", "cl", "q_sum", "modules")).alias("end"))
    new_state = state.join(small.withColumn("whole", F.lit(True)), "graph_id", "left").join(ends, "graph_id", "left").select(
        "graph_id", "n_vertices", "tau", "prob_sum",
        F.coalesce("end.q_sum", "q_sum").alias("q_sum"),
        F.coalesce("end.cl", "codelength").alias("codelength"),
        "terms",
        F.coalesce("end.modules", "modules").alias("modules"),
        (F.col("merges") + F.coalesce("end.seq", F.lit(0))).cast("int").alias("merges"),
        (F.col("active") & F.col("whole").isNull()).alias("active"),
    )
    return cands.join(small, "graph_id", "left_anti"), new_state, trace_rows, done


def _set_round(scored, cands, state, live, n_graphs, certified):
    """Greedy merges within bounded sets (see ``certified``); None when no graph can merge."""
    sets = certified_sets.candidate_sets(scored, cands, n_graphs).join(live, "graph_id")
    sim = materialize(certified_sets.run_replay(sets, certified))
    bound = sim.count()
    if not bound:
        sim.unpersist()
        return None
    mapping = sim.filter(F.col("kind") == "map").select(
        "graph_id", F.col("module").alias("old"), F.col("a").alias("new")
    )
    new_stats = sim.filter(F.col("kind") == "stat").select("graph_id", "module", "n", "p", "w", "q")
    ends = sim.filter(F.col("kind") == "state").select(
        "graph_id", F.col("seq").alias("k"), F.col("cl").alias("new_cl"),
        F.col("n").alias("new_modules"), F.col("p").alias("new_q_sum"),
    )
    going = cands.join(maybe_broadcast(ends.select("graph_id"), n_graphs), "graph_id", "left_semi")
    new_cands = certified_sets.apply_renames(going, mapping, new_stats, bound)
    trace_rows = sim.filter(F.col("kind") == "merge").join(
        state.select("graph_id", F.col("merges").alias("before")), "graph_id"
    ).select(
        "graph_id", (F.col("before") + F.col("seq")).cast("int").alias("round"),
        F.col("a").alias("m1"), F.col("b").alias("m2"), "dl", F.col("cl").alias("codelength"),
    )
    new_state = state.join(ends, "graph_id", "left").select(
        "graph_id", "n_vertices", "tau", "prob_sum",
        F.coalesce("new_q_sum", "q_sum").alias("q_sum"),
        F.coalesce("new_cl", "codelength").alias("codelength"),
        "terms",
        F.coalesce("new_modules", "modules").alias("modules"),
        (F.col("merges") + F.coalesce("k", F.lit(0))).cast("int").alias("merges"),
        (F.col("active") & F.col("k").isNotNull()).alias("active"),
    )
    return new_cands, new_state, trace_rows, sim


def _mutual_round(scored, cands, state):
    """Merges of mutual best pairs; None when no graph can merge."""
    chosen = materialize(_mutual_choice(scored))
    if chosen.count() == 0:
        chosen.unpersist()
        return None
    going = cands.join(chosen.select("graph_id").distinct(), "graph_id", "left_semi")
    new_cands = _apply_many(going, chosen)
    # Merges of one round are numbered by pair; the code length after each is
    # that of the whole round, since they apply together.
    trace_rows = chosen.join(
        state.select("graph_id", F.col("merges").alias("before")), "graph_id"
    ).select(
        "graph_id",
        (F.col("before") + F.row_number().over(
            Window.partitionBy("graph_id").orderBy("a", "b"))).cast("int").alias("round"),
        F.col("a").alias("m1"), F.col("b").alias("m2"), "dl",
        F.col("new_cl").alias("codelength"),
    )
    return new_cands, _next_state(state, chosen), trace_rows, chosen


def _next_state(state: DataFrame, chosen: DataFrame) -> DataFrame:
    """Graph state after a round of mutual merges."""
    agg = chosen.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("dq").alias("dq"), F.sum("dterms").alias("dterms"),
        F.first("new_cl").alias("new_cl"),
    )
    k = F.coalesce("k", F.lit(0))
    return state.join(agg, "graph_id", "left").select(
        "graph_id", "n_vertices", "tau", "prob_sum",
        (F.col("q_sum") + F.coalesce("dq", F.lit(0.0))).alias("q_sum"),
        F.coalesce("new_cl", "codelength").alias("codelength"),
        (F.col("terms") + F.coalesce("dterms", F.lit(0.0))).alias("terms"),
        (F.col("modules") - k).alias("modules"),
        (F.col("merges") + k).cast("int").alias("merges"),
        (F.col("active") & F.col("k").isNotNull()).alias("active"),
    )


def _mutual_choice(scored: DataFrame) -> DataFrame:
    """Pairs with dL <= 0 that are the best choice of both ends.

    They are ranked by gain in classes: the best pair of the graph, then by halved gain
    and, within it, by a hash. A graph takes as many classes as leave its code length no
    higher than before; the first one always does.
    """
    neg = scored.filter(F.col("dl") <= 0).withColumn("key", best_key())
    ends = neg.select("graph_id", F.explode(F.array("m1", "m2")).alias("module"), "key")
    best_end = ends.groupBy("graph_id", "module").agg(F.min("key").alias("key"))
    both = (
        best_end.groupBy("graph_id", "key").agg(F.count(F.lit(1)).alias("ends")).filter("ends = 2")
        .select("graph_id", F.col("key.m1").alias("m1"), F.col("key.m2").alias("m2"))
    )
    top = best_end.groupBy("graph_id").agg(F.min("key").alias("top"))
    p12 = F.col("p1") + F.col("p2")
    halvings = F.when(F.col("dl") < 0, F.floor(F.log2(F.col("top.k") / F.col("dl")))).otherwise(60)
    rank = F.greatest(F.lit(0), F.least(F.lit(60), halvings)) * 64 + F.pmod(F.xxhash64("m1", "m2"), F.lit(64))
    picked = neg.join(both, ["graph_id", "m1", "m2"]).join(top, "graph_id").select(
        "graph_id", F.col("m1").alias("a"), F.col("m2").alias("b"),
        (F.col("n1") + F.col("n2")).alias("n12"), p12.alias("p12"),
        (F.col("w1") + F.col("w2") - F.col("w1221")).alias("w12"), F.col("q12").alias("q12_m"), "dl",
        (F.col("q12") - F.col("q1") - F.col("q2")).alias("dq"),
        (module_term(p12, F.col("q12")) - module_term(F.col("p1"), F.col("q1"))
         - module_term(F.col("p2"), F.col("q2"))).alias("dterms"),
        F.when(F.col("key") == F.col("top"), F.lit(-1)).otherwise(F.coalesce(rank, F.lit(60 * 64))).alias("class"),
        "q_sum", "terms", "modules", "prob_sum", "codelength",
    )
    classes = picked.groupBy("graph_id", "class").agg(
        F.count(F.lit(1)).alias("k"), F.sum("dq").alias("dq"), F.sum("dterms").alias("dterms"),
        *(F.first(c).alias(c) for c in ("q_sum", "terms", "modules", "prob_sum", "codelength")),
    )
    so_far = Window.partitionBy("graph_id").orderBy("class")
    k, dq, dterms = (F.sum(c).over(so_far) for c in ("k", "dq", "dterms"))
    after = F.when(F.col("modules") - k == 1, -F.col("prob_sum")).otherwise(
        F.col("terms") + dterms + plogp(F.col("q_sum") + dq) - F.col("prob_sum")
    )
    last = (
        classes.select("graph_id", "class", "codelength", after.alias("new_cl"))
        .filter((F.col("new_cl") <= F.col("codelength")) | (F.col("class") == -1))
        .groupBy("graph_id").agg(F.max(F.struct("class", "new_cl")).alias("last"))
    )
    return picked.join(last, "graph_id").filter(F.col("class") <= F.col("last.class")).select(
        "graph_id", "a", "b", "n12", "p12", "w12", "q12_m", "dl", "dq", "dterms", F.col("last.new_cl").alias("new_cl")
    )


def resolve_membership(vertices: DataFrame, merges: DataFrame) -> DataFrame:
    """Final module of every vertex from the merge log (m2 merged into m1).

    The log is a forest whose parents have smaller ids; pointer jumping halves
    the depth per pass, so about log2(depth) joins resolve it. Logs that fit into a task
    are followed there.
    """
    merges = cut_lineage(
        merges.select("graph_id", F.col("m2").alias("child"), F.col("m1").alias("parent"))
    )
    small, _, n_large = small_graphs.small_and_large(merges)
    rooted = cut_lineage(small_graphs.rooted(merges.join(small, "graph_id", "left_semi")))
    parent = merges.join(small, "graph_id", "left_anti")
    while n_large:
        up = parent.select("graph_id", F.col("child").alias("parent"), F.col("parent").alias("gp"))
        nxt = parent.join(up, ["graph_id", "parent"], "left")
        moved = nxt.filter(F.col("gp").isNotNull()).limit(1).count()
        if moved == 0:
            break
        parent = cut_lineage(
            nxt.select("graph_id", "child", F.coalesce("gp", "parent").alias("parent"))
        )
    parent = parent.unionByName(rooted)
    return vertices.select("graph_id", "node_id").join(
        parent.withColumnRenamed("child", "node_id"), ["graph_id", "node_id"], "left"
    ).select("graph_id", "node_id", F.coalesce("parent", "node_id").alias("module"))
