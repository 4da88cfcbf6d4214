"""Plain-Python versions of the iterative graph jobs, for small graphs only.

Each takes the graph as Python lists and follows the definitions directly:
no Spark, no shared code with the library.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict


def plogp(x: float) -> float:
    return x * math.log2(x) if x > 0 else 0.0


def clean_edges(rows):
    """rows: (src, dst, weight, observed_at); exact copies count once.

    Returns the merged loop-free {(src, dst): weight} and the usable rows.
    """
    usable = []
    for src, dst, w, _ in set(rows):
        if dst is None:
            continue
        if w is not None and (math.isnan(w) or w <= 0 or math.isinf(w)):
            continue
        usable.append((src, dst, 1.0 if w is None else w))
    merged = defaultdict(float)
    for src, dst, w in usable:
        if src != dst:
            merged[(src, dst)] += w
    return dict(merged), usable


def pagerank(vertices, merged, tau, err_factor, max_steps=100):
    n = len(vertices)
    out = defaultdict(float)
    for (s, _), w in merged.items():
        out[s] += w
    x = {v: 1.0 / n for v in vertices}
    for k in range(1, max_steps + 1):
        dmass = sum(x[v] for v in vertices if out[v] == 0)
        inflow = defaultdict(float)
        for (s, d), w in merged.items():
            inflow[d] += x[s] * w / out[s]
        new = {v: tau / n + (1 - tau) * (inflow[v] + dmass / n) for v in vertices}
        dist = math.sqrt(sum((new[v] - x[v]) ** 2 for v in vertices))
        x = new
        if dist < 1.0 / (n * err_factor):
            return x, k
    return x, max_steps


def greedy_mapeq(vertices, merged, x, tau):
    n_all = len(vertices)
    out = defaultdict(float)
    for (s, _), w in merged.items():
        out[s] += w

    def q_of(n, p, w):
        tele = tau * (n_all - n) / (n_all - 1) * p if n_all > 1 else 0.0
        return tele + (1 - tau) * w

    flow = {(s, d): x[s] * w / out[s] for (s, d), w in merged.items()}
    stats = {}
    for v in vertices:
        w = sum(f for (s, _), f in flow.items() if s == v)
        stats[v] = [1, x[v], w, q_of(1, x[v], w)]
    pairs = defaultdict(float)
    for (s, d), f in flow.items():
        pairs[(min(s, d), max(s, d))] += f
    prob_sum = sum(plogp(x[v]) for v in vertices)
    q_sum = sum(s[3] for s in stats.values())
    if len(stats) == 1:
        cl = -prob_sum
    else:
        cl = sum(-2 * plogp(s[3]) + plogp(s[1] + s[3]) for s in stats.values()) + plogp(q_sum) - prob_sum
    parent = {}
    while pairs:
        best = None
        for (a, b), wab in pairs.items():
            na, pa, wa, qa = stats[a]
            nb, pb, wb, qb = stats[b]
            q12 = q_of(na + nb, pa + pb, wa + wb - wab)
            s = q_sum + q12 - qa - qb
            if q12 > 0 and s > 0:
                dl = (plogp(s) - plogp(q_sum) - 2 * plogp(q12) + 2 * plogp(qa) + 2 * plogp(qb)
                      + plogp(pa + pb + q12) - plogp(pa + qa) - plogp(pb + qb))
            else:
                dl = -prob_sum - cl
            key = (round(dl, 12), a, b)
            if best is None or key < best[0]:
                best = (key, dl, a, b, q12)
        _, dl, a, b, q12 = best
        if dl > 0:
            break
        na, pa, wa, qa = stats[a]
        nb, pb, wb, qb = stats[b]
        wab = pairs.pop((a, b))
        stats[a] = [na + nb, pa + pb, wa + wb - wab, q12]
        del stats[b]
        q_sum += q12 - qa - qb
        cl += dl
        parent[b] = a
        for k in [k for k in pairs if b in k]:
            w = pairs.pop(k)
            other = k[0] if k[1] == b else k[1]
            pairs[(min(a, other), max(a, other))] += w

    def root(v):
        while v in parent:
            v = parent[v]
        return v

    return {v: root(v) for v in vertices}, cl


def label_propagation(usable, rounds):
    nbrs = defaultdict(list)
    for s, d, *_ in usable:
        nbrs[s].append(d)
        nbrs[d].append(s)
    labels = {v: v for v in nbrs}
    for _ in range(rounds):
        new = {}
        for v, ns in nbrs.items():
            votes = Counter(labels[u] for u in ns)
            top = max(votes.values())
            new[v] = min(lab for lab, c in votes.items() if c == top)
        labels = new
    return labels
