"""Map-equation formulas as Spark column expressions.

plogp(x) = x * log2(x) with plogp(0) = 0 (Spark's log2(0) is NULL, so the
guard is needed). Q(n, p, w) is the exit probability of a module of n
vertices, visit rate p and exit flow w in a graph of N vertices with teleport
probability tau.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plogp(x: Column) -> Column:
    return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))


def exit_prob(n: Column, p: Column, w: Column, n_vertices: Column, tau: Column) -> Column:
    """Q(n, p, w) = tau * (N - n) / (N - 1) * p + (1 - tau) * w."""
    teleport = F.when(n_vertices > 1, tau * (n_vertices - n) / (n_vertices - 1) * p).otherwise(
        F.lit(0.0)
    )
    return teleport + (1 - tau) * w


def module_term(p: Column, q: Column) -> Column:
    """Per-module part of the code length: -2 plogp(q) + plogp(p + q)."""
    return -2 * plogp(q) + plogp(p + q)


def merge_delta(
    n1: Column, p1: Column, w1: Column, q1: Column,
    n2: Column, p2: Column, w2: Column, q2: Column,
    w1221: Column, q_sum: Column, codelength: Column, prob_sum: Column,
    n_vertices: Column, tau: Column,
) -> tuple[Column, Column]:
    """(dL, q12) of merging modules 1 and 2 joined by flow w1221 both ways."""
    w12 = w1 + w2 - w1221
    q12 = exit_prob(n1 + n2, p1 + p2, w12, n_vertices, tau)
    s = q_sum + q12 - q1 - q2
    regular = (
        plogp(s) - plogp(q_sum) - 2 * plogp(q12) + 2 * plogp(q1) + 2 * plogp(q2)
        + plogp(p1 + p2 + q12) - plogp(p1 + q1) - plogp(p2 + q2)
    )
    dl = F.when((q12 > 0) & (s > 0), regular).otherwise(-prob_sum - codelength)
    return dl, q12
