"""Walks, merges and label rounds of graphs small enough for one task.

Most graphs of a large collection are small. Spark deals them out by ``graph_id``, and
each is iterated where it lies, so a round costs no job and no shuffle. ``TASK_ROWS``
bounds what a task holds of one graph; the callers iterate larger graphs by joins over
all tasks, with the same results.
"""

from __future__ import annotations

import heapq
import math
import sys
from array import array

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, maybe_broadcast

# Merging takes the most: 0.7 GB and 100 seconds for each million pairs of modules.
TASK_ROWS = 4_000_000
# Neighbours from which a module's pairs are compared as arrays.
MANY = 24
UNKNOWN = -1


def small_and_large(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """graph_id of each graph with at most ``TASK_ROWS`` of ``rows``; how many there are, and how many larger ones.

    A graph with nulls in ``rows`` counts as a large one, since joins know how to treat them.
    """
    filled = [F.count(c) == F.count(F.lit(1)) for c in rows.columns if c != "graph_id"]
    small = F.col("graph_id").isNotNull() & (F.count(F.lit(1)) <= TASK_ROWS)
    for whole in filled:
        small = small & whole
    graphs = cut_lineage(rows.groupBy("graph_id").agg(small.alias("small")))
    n, n_small = graphs.agg(F.count(F.lit(1)), F.count_if("small")).first()
    return maybe_broadcast(graphs.filter("small").select("graph_id"), n), n_small, n - n_small


def _shipped() -> None:
    """Let this module's functions travel with their tasks, so executors need only numpy and pandas."""
    for name in (__name__, "graphloom.session"):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` with each graph in one of as many tasks as the session shuffles to.

    Spark joins small partitions by their bytes; merging takes far longer than its bytes tell.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "graph_id")


def walked(vertices: DataFrame, transitions: DataFrame, limit: int, stop: str | None, l1_tolerance: float) -> DataFrame:
    """graph_id, node_id, rank, iterations of small graphs, by the rules of ``walk.random_walk``.

    vertices: graph_id, node_id, dangling, n, tau, err_factor. Without ``stop``, ``limit`` steps are taken.
    """

    def run(points: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(points["node_id"].to_numpy())
        dangling = np.isin(ids, points["node_id"][points["dangling"]])
        n, tau, err_factor = (points[c].iloc[0] if len(ids) else 1.0 for c in ("n", "tau", "err_factor"))
        src, dst = (np.searchsorted(ids, edges[c].to_numpy("int64")) for c in ("src", "dst"))
        prob, rank, steps, done = edges["prob"].to_numpy(float), np.full(len(ids), 1.0 / n), 0, False
        while steps < limit and not done:
            inflow = np.bincount(dst, rank[src] * prob, len(ids))
            after = tau / n + (1 - tau) * (inflow + rank[dangling].sum() / n)
            change, rank, steps = after - rank, after, steps + 1
            if stop == "distance":
                done = math.sqrt((change * change).sum()) < 1.0 / (n * err_factor)
            elif stop == "l1_bound":
                done = (1 - tau) / tau * np.abs(change).sum() <= l1_tolerance
        if stop == "l1_bound" and not done:
            raise ArithmeticError(f"a graph is not within {l1_tolerance} of its rates after {steps} steps")
        graph = points["graph_id"].iloc[0] if len(ids) else None
        return pd.DataFrame({"graph_id": graph, "node_id": ids, "rank": rank, "iterations": steps})

    _shipped()
    key = vertices.schema["graph_id"].dataType.simpleString()
    return vertices.groupBy("graph_id").cogroup(transitions.groupBy("graph_id")).applyInPandas(
        run, f"graph_id {key}, node_id bigint, rank double, iterations int"
    )


def labelled(nbrs: DataFrame, snapshots: tuple[int, ...]) -> DataFrame:
    """Labels of small graphs by the rounds of ``labels.propagate``.

    nbrs: graph_id, node_id, neighbor, mult, limit. Returns graph_id, node_id, label, ``before`` and
    ``before_that`` of the two rounds before the last, and ``after_<r>`` for each of ``snapshots``.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, node = np.unique(rows["node_id"].to_numpy(), return_inverse=True)
        neighbor, mult = np.searchsorted(ids, rows["neighbor"].to_numpy()), rows["mult"].to_numpy()
        limit = rows["limit"].iloc[0]
        # Labels are numbered like the ids, so the smallest number is the smallest label.
        rounds = [np.arange(len(ids))]
        for _ in range(0 if pd.isna(limit) else int(limit)):
            pairs, at = np.unique(node * len(ids) + rounds[-1][neighbor], return_inverse=True)
            voter, choice = np.divmod(pairs, len(ids))
            order = np.lexsort((choice, -np.bincount(at, mult), voter))
            rounds.append(choice[order][np.append(True, np.diff(voter[order]) > 0)])
        last = len(rounds) - 1
        seen = {"label": last, "before": max(last - 1, 0), "before_that": max(last - 2, 0)}
        seen |= {f"after_{r}": min(r, last) for r in snapshots}
        found = pd.DataFrame({"graph_id": rows["graph_id"].iloc[0], "node_id": ids}
                             | {name: ids[rounds[r]] for name, r in seen.items()})
        return found if last else found.assign(before_that=None)

    _shipped()
    key = nbrs.schema["graph_id"].dataType.simpleString()
    names = ["node_id", "label", "before", "before_that", *(f"after_{r}" for r in snapshots)]
    return nbrs.groupBy("graph_id").applyInPandas(run, f"graph_id {key}, " + ", ".join(f"{c} bigint" for c in names))


def merged(pairs: DataFrame, mutual_rounds: int = 0) -> DataFrame:
    """All greedy merges of small graphs: graph_id, seq, a, b, dl, cl (the code length after it), q_sum, modules.

    pairs: the candidates of ``merging.greedy_merge`` with their graph's state. With
    ``mutual_rounds``, so many rounds of mutual best pairs come first.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found, graph = [], rows["graph_id"].iloc[0]
        if mutual_rounds:
            found, rows, _ = mutual_merges(rows, mutual_rounds)
        if len(rows):
            modules = Modules(rows)
            found += [(modules.ids[a], modules.ids[b], dl, cl, modules.q_sum, modules.count) for a, b, dl, cl in modules.merges()]
        result = pd.DataFrame(found, columns=["a", "b", "dl", "cl", "q_sum", "modules"])
        return result.assign(graph_id=graph, seq=range(1, len(found) + 1))

    _shipped()
    key = pairs.schema["graph_id"].dataType.simpleString()
    return _dealt(pairs).groupBy("graph_id").applyInPandas(
        run, f"graph_id {key}, seq int, a bigint, b bigint, dl double, cl double, q_sum double, modules bigint"
    )


def mutual_sizes(pairs: DataFrame, rounds: int) -> DataFrame:
    """round, merges, modules (before it) of each graph's rounds of mutual merges, up to the first without merges."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = pd.DataFrame(mutual_merges(rows, rounds)[2], columns=["merges", "modules"])
        return sizes.assign(round=range(1, len(sizes) + 1))

    _shipped()
    return _dealt(pairs).groupBy("graph_id").applyInPandas(run, "round int, merges bigint, modules bigint")


def rooted(merges: DataFrame) -> DataFrame:
    """graph_id, child, parent: the last module of each merged one; merges: graph_id, child, parent < child."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("child", ignore_index=True)
        root: dict[int, int] = {}
        for child, parent in zip(rows["child"].tolist(), rows["parent"].tolist()):
            root[child] = root.get(parent, parent)
        return rows.assign(parent=rows["child"].map(root))

    _shipped()
    return merges.groupBy("graph_id").applyInPandas(run, merges.schema)


def _plogp(x: float) -> float:
    return x * math.log2(x) if x > 0 else 0.0


def _plogps(x: np.ndarray) -> np.ndarray:
    return x * np.log2(np.where(x > 0, x, 1.0))


def _hashed(ids: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives, so that graphs of all sizes rank their pairs alike."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    h = (seed + p5 + np.uint64(8)) ^ (turned(ids.astype(np.int64).view(np.uint64) * p2, 31) * p1)
    h = turned(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def _classes(dl: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rank of pairs by gain, the best one first: -1 for it, then by halved gain and, within it, by a hash."""
    with np.errstate(divide="ignore"):
        halvings = np.where(dl < 0, np.floor(np.log2(dl.min() / np.where(dl < 0, dl, -1.0))), 60)
    hashed = _hashed(b, _hashed(a, np.full(len(a), 42, np.uint64)))
    return np.clip(halvings, 0, 60).astype(np.int64) * 64 + (hashed % np.uint64(64)).astype(np.int64)


def mutual_merges(pairs: pd.DataFrame, rounds: int) -> tuple[list[tuple], pd.DataFrame, list[tuple]]:
    """Rounds of merges of mutual best pairs, by the rules of ``merging``.

    Returns the merges, the pairs left, and the merges and modules of each round.
    """
    row, found, sizes = pairs.iloc[0], [], []
    q_sum, length, terms, count = float(row.q_sum), float(row.codelength), float(row.terms), int(row.modules)
    n_vertices, tau, prob_sum = float(row.n_vertices), float(row.tau), float(row.prob_sum)
    m1, m2, flow = (pairs[c].to_numpy() for c in ("m1", "m2", "w1221"))
    ids, first, place = np.unique(np.concatenate([m1, m2]), return_index=True, return_inverse=True)
    n, p, w, q = (np.concatenate([pairs[f"{s}1"], pairs[f"{s}2"]])[first].astype(float) for s in "npwq")
    a, b = place.reshape(2, -1)
    a, b = np.minimum(a, b), np.maximum(a, b)    # numbered like the ids
    while len(sizes) < rounds:
        n12, p12, w12 = n[a] + n[b], p[a] + p[b], w[a] + w[b] - flow
        tele = tau * (n_vertices - n12) / (n_vertices - 1) * p12 if n_vertices > 1 else 0.0
        q12 = tele + (1 - tau) * w12
        s = q_sum + q12 - q[a] - q[b]
        dterms = _plogps(p12 + q12) - 2 * _plogps(q12) - (_plogps(p + q) - 2 * _plogps(q))[np.stack([a, b])].sum(axis=0)
        dl = np.where((q12 <= 0) | (s <= 0), -prob_sum - length, _plogps(s) - _plogp(q_sum) + dterms)
        good = np.flatnonzero(dl <= 0)
        good = good[np.lexsort((b[good], a[good], np.rint(dl[good] * 1e12)))]
        if not len(good):
            sizes.append((0, count))
            break
        order, best = np.arange(len(good)), np.full(len(ids), len(good))
        for end in (a, b):
            np.minimum.at(best, end[good], order)
        both = good[(best[a[good]] == order) & (best[b[good]] == order)]
        rank = _classes(dl[both], ids[a[both]], ids[b[both]])
        rank[0] = -1
        both = both[np.argsort(rank, kind="stable")]
        rank = np.sort(rank)
        dq = q12[both] - q[a[both]] - q[b[both]]
        left = count - np.arange(1, len(both) + 1)
        after = np.where(left == 1, -prob_sum, terms + dterms[both].cumsum() + _plogps(q_sum + dq.cumsum()) - prob_sum)
        # A class is taken whole, so only the length after its last pair counts.
        ends = np.flatnonzero(np.append(rank[1:] != rank[:-1], True))
        k = int(ends[(after[ends] <= length) | (ends == 0)][-1]) + 1
        chosen = both[:k]
        x, y = a[chosen], b[chosen]
        q_sum, length, terms = q_sum + dq[:k].sum(), float(after[k - 1]), terms + dterms[chosen].sum()
        sizes.append((k, count))
        found += zip(ids[x].tolist(), ids[y].tolist(), dl[chosen].tolist(), [length] * k, [q_sum] * k, range(count - 1, count - k - 1, -1))
        count -= k
        n[x], p[x], w[x], q[x] = n12[chosen], p12[chosen], w12[chosen], q12[chosen]
        into = np.arange(len(ids))
        into[y] = x
        a, b = np.minimum(into[a], into[b]), np.maximum(into[a], into[b])
        keep = a != b
        joined, at = np.unique(a[keep] * len(ids) + b[keep], return_inverse=True)
        flow = np.bincount(at, flow[keep], len(joined))
        a, b = np.divmod(joined, len(ids))
    state = {"q_sum": q_sum, "codelength": length, "terms": terms, "modules": count}
    ends = {f"{s}{k}": v[e] for k, e in ((1, a), (2, b)) for s, v in zip("npwq", (n, p, w, q))}
    rest = pd.DataFrame({"m1": ids[a], "m2": ids[b], "w1221": flow} | ends)
    return found, rest.assign(**state, n_vertices=n_vertices, tau=tau, prob_sum=prob_sum), sizes


class Modules:
    """Modules of one graph with all their pairs, merged greedily.

    A module's best pair is searched when the module changes. Until then the dL of its
    pairs only rises, so what the search found bounds them from below. A pair is looked
    after by the end that changed last.
    """

    def __init__(self, pairs: pd.DataFrame):
        row = pairs.iloc[0]
        self.q_sum, self.length, self.prob_sum = float(row.q_sum), float(row.codelength), float(row.prob_sum)
        self.n_vertices, self.tau, self.count = float(row.n_vertices), float(row.tau), int(row.modules)
        m1, m2 = pairs["m1"].to_numpy(), pairs["m2"].to_numpy()
        self.ids, first, place = np.unique(np.concatenate([m1, m2]), return_index=True, return_inverse=True)
        # Numbers for single modules and, over the same memory, arrays for many.
        self.n, self.p, self.w, self.q = (
            array("d", np.concatenate([pairs[f"{s}1"], pairs[f"{s}2"]])[first].astype(float)) for s in "npwq"
        )
        self.stats = [np.frombuffer(s) for s in (self.n, self.p, self.w, self.q)]
        self.slots: list[dict[int, int]] = [{} for _ in self.ids]
        self.near = [array("q") for _ in self.ids]
        self.flow = [array("d") for _ in self.ids]
        ends = place.reshape(2, -1).tolist()
        for a, b, w in zip(*ends, pairs["w1221"].tolist()):
            self.add(a, b, w)
            self.add(b, a, w)
        self.changed = [0] * len(self.ids)

    def add(self, a: int, b: int, w: float) -> None:
        slot = self.slots[a].setdefault(b, len(self.near[a]))
        if slot < len(self.near[a]):
            self.flow[a][slot] += w
        else:
            self.near[a].append(b)
            self.flow[a].append(w)

    def drop(self, a: int, b: int) -> float:
        slot, last = self.slots[a].pop(b), self.near[a].pop()
        w, moved = self.flow[a][slot], self.flow[a].pop()
        if last != b:
            self.near[a][slot], self.flow[a][slot], self.slots[a][last] = last, moved, slot
        return w

    def exit(self, n, p, w):
        """Exit probability of a module, or of many."""
        tele = self.tau * (self.n_vertices - n) / (self.n_vertices - 1) * p if self.n_vertices > 1 else 0.0
        return tele + (1 - self.tau) * w

    def delta(self, a: int, b: int, flow: float) -> float:
        p, q1, q2 = self.p[a] + self.p[b], self.q[a], self.q[b]
        q = self.exit(self.n[a] + self.n[b], p, self.w[a] + self.w[b] - flow)
        s = self.q_sum + q - q1 - q2
        if q <= 0 or s <= 0:
            return -self.prob_sum - self.length
        return (_plogp(s) - _plogp(self.q_sum) - 2 * _plogp(q) + 2 * _plogp(q1) + 2 * _plogp(q2)
                + _plogp(p + q) - _plogp(self.p[a] + q1) - _plogp(self.p[b] + q2))

    def deltas(self, a: int) -> np.ndarray:
        """dL of all pairs of a module, as ``delta`` gives them."""
        near = np.frombuffer(self.near[a], np.int64)
        n2, p2, w2, q2 = (s[near] for s in self.stats)
        p, q1 = self.p[a] + p2, self.q[a]
        q = self.exit(self.n[a] + n2, p, self.w[a] + w2 - np.frombuffer(self.flow[a]))
        s = self.q_sum + q - q1 - q2
        dl = (_plogps(s) - _plogp(self.q_sum) - 2 * _plogps(q) + 2 * _plogp(q1) + 2 * _plogps(q2)
              + _plogps(p + q) - _plogp(self.p[a] + q1) - _plogps(p2 + q2))
        return np.where((q <= 0) | (s <= 0), -self.prob_sum - self.length, dl)

    def best(self, a: int) -> tuple | None:
        """((dL in 1e-12, m1, m2) of the module's best pair, a, other end, the same key of the next best, clock)."""
        near, clock = self.near[a], self.clock
        if not near:
            return None
        if len(near) < MANY:
            keys = sorted((round(self.delta(a, b, w) * 1e12), b) for b, w in zip(near, self.flow[a]))[:2]
        else:
            k, ends = np.rint(self.deltas(a) * 1e12), np.frombuffer(near, np.int64)
            low = np.partition(k, 1)[1]
            keys = sorted(zip(k[k <= low].tolist(), ends[k <= low].tolist()))[:2]
        key, *rest = ((k, min(a, b), max(a, b)) for k, b in keys)
        return key, a, keys[0][1], rest[0] if rest else (math.inf, 0, 0), clock

    def merge(self, a: int, b: int) -> tuple[float, float]:
        """Merge b into a; returns dL and the code length after it."""
        flow = self.drop(a, b)
        self.drop(b, a)
        dl = self.delta(a, b, flow)
        n, p, w = self.n[a] + self.n[b], self.p[a] + self.p[b], self.w[a] + self.w[b] - flow
        q = self.exit(n, p, w)
        self.q_sum += q - self.q[a] - self.q[b]
        self.length += dl
        self.count -= 1
        self.n[a], self.p[a], self.w[a], self.q[a] = n, p, w, q
        for other, w in zip(self.near[b], self.flow[b]):
            self.drop(other, b)
            self.add(other, a, w)
        if len(self.near[b]) > len(self.near[a]):
            self.slots[a], self.slots[b] = self.slots[b], self.slots[a]
            self.near[a], self.near[b] = self.near[b], self.near[a]
            self.flow[a], self.flow[b] = self.flow[b], self.flow[a]
        for other, w in zip(self.near[b], self.flow[b]):
            self.add(a, other, w)
        self.slots[b], self.near[b], self.flow[b] = {}, array("q"), array("d")
        self.clock += 1
        self.changed[a] = self.changed[b] = self.clock
        return dl, self.length

    def merges(self):
        """Merge the best pair while its dL is <= 0; yields (a, b, dL, code length) each time."""
        self.clock = 0
        heap = [found for a in range(len(self.ids)) if (found := self.best(a))]
        heapq.heapify(heap)
        while heap:
            key, a, b, rest, clock = heapq.heappop(heap)
            if self.changed[a] > clock:
                continue    # searched again since
            if b == UNKNOWN:
                if found := self.best(a):
                    heapq.heappush(heap, found)
                continue
            if self.changed[b] > clock:
                # The other end looks after this pair now.
                if rest[0] < math.inf:
                    heapq.heappush(heap, (rest, a, UNKNOWN, rest, clock))
                continue
            dl = self.delta(a, b, self.flow[a][self.slots[a][b]])
            now = (round(dl * 1e12), *key[1:])
            if now > rest:
                heapq.heappush(heap, self.best(a))
            elif heap and now > heap[0][0]:
                heapq.heappush(heap, (now, a, b, rest, clock))
            elif dl > 0:
                return
            else:
                a, b = key[1:]
                yield (a, b, *self.merge(a, b))
                if self.count == 2:
                    heap = []    # the last two modules may collapse into one, which can lower their pair's dL
                if found := self.best(a):
                    heapq.heappush(heap, found)
