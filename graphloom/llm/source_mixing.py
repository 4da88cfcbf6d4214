"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 1 (as it
is) and 0 (all sources alike), divided by their sum. The exponent is bisected: it goes
down until the weights reach a target entropy, but never so far that a source would be
repeated more often than allowed. The weights are then realised within a token budget.
A source is read in whole passes; of its last pass come as many blocks, in the order of
a random permutation, as the budget still holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.text import read_table, slices, word_spans
from graphloom.session import cut_lineage

# Blocks that each source is dealt into, whatever its size.
BLOCKS = 1024


def count_words(docs: DataFrame) -> DataFrame:
    """(doc_id, source, n_tokens): the words of each text and one end each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                part = batch.slice(texts.first, len(texts))
                n = np.diff(word_spans(texts)[2]) + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(n)], ["doc_id", "source", "n_tokens"]
                )

    return docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(
        run, "doc_id long, source string, n_tokens long"
    )


def mixing_exponent(shares: DataFrame, entropy_share: float, budget_share: float, most_passes: float) -> float:
    """Exponent for ``shares`` (share), one row per source, found by repeated bisection.

    Each step evaluates 15 exponents within the interval in one aggregation, so the
    sources stay distributed however many there are.
    """
    low, high, log = 0.0, 1.0, F.log("share")
    for _ in range(5):
        tried = np.linspace(low, high, 17)[1:-1].tolist()
        sums = [F.count("*").alias("n"), F.min("share").alias("least")]
        for k, a in enumerate(tried):
            sums += [F.sum(F.exp(a * log)).alias(f"z{k}"), F.sum(F.exp(a * log) * log).alias(f"m{k}")]
        row = shares.agg(*sums).first()
        if row.n < 2:
            return 1.0
        flat = 0
        for k, a in enumerate(tried):
            # Both the entropy and the passes over the smallest source fall as the exponent grows.
            entropy = np.log(row[f"z{k}"]) - a * row[f"m{k}"] / row[f"z{k}"]
            passes = budget_share * row.least ** (a - 1) / row[f"z{k}"]
            flat += entropy >= entropy_share * np.log(row.n) or passes > most_passes
        low, high = [low, *tried, high][flat : flat + 2]
    return high


def _random(*what: str | int) -> Column:
    return F.xxhash64(*(F.lit(w) if isinstance(w, int) else F.col(w) for w in what))


def plan_copies(
    docs: DataFrame, entropy_share: float = 0.95, budget_share: float = 1.0, most_passes: float = 4.0, seed: int = 1
) -> DataFrame:
    """(doc_id, source, n_tokens, weight, copies): how often the mixture reads each document.

    ``entropy_share`` is the target entropy as a share of that of equal weights,
    ``budget_share`` the token budget as a share of all tokens. Documents without a
    source form a source of their own. Rows that repeat a doc_id count as one document.
    """
    counted = count_words(docs).groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("n_tokens").alias("n_tokens"))
    counted = cut_lineage(
        counted.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("part", F.pmod(_random("doc_id", seed), F.lit(BLOCKS)))
    )
    blocks = counted.groupBy("name", "part").agg(F.sum("n_tokens").alias("tokens"))
    blocks = cut_lineage(blocks)
    sources = blocks.groupBy("name").agg(F.sum("tokens").alias("all"))
    total = sources.agg(F.sum("all")).first()[0] or 1
    sources = sources.withColumn("share", F.col("all") / total)
    exponent = mixing_exponent(sources, entropy_share, budget_share, most_passes)
    raised = F.pow("share", F.lit(exponent))
    norm = sources.agg(F.sum(raised)).first()[0] or 1.0
    target = F.col("weight") * budget_share * total
    sources = sources.withColumn("weight", raised / norm).select(
        "name", "weight", F.floor(target / F.col("all")).alias("passes"), (target % F.col("all")).alias("rest")
    )
    # The last pass reads the blocks of a source in permuted order until its budget is spent.
    order = Window.partitionBy("name").orderBy(_random("name", "part", seed + 1), "part")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    blocks = blocks.withColumn("before", before).join(sources, "name")
    left = (F.col("rest") - F.col("before")).alias("left")
    placed = counted.join(blocks.select("name", "part", "weight", "passes", "tokens", left), ["name", "part"])
    whole = placed.withColumn("extra", (F.col("left") >= F.col("tokens")).cast("long"))
    cut = (F.col("left") > 0) & (F.col("left") < F.col("tokens"))
    inside = Window.partitionBy("name", "part").orderBy(_random("doc_id", seed + 2), "doc_id")
    reached = F.sum("n_tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens") / 2
    partly = placed.filter(cut).withColumn("extra", (reached <= F.col("left")).cast("long"))
    return whole.filter(~cut).unionByName(partly).select(
        "doc_id", "source", "n_tokens", "weight", (F.col("passes") + F.col("extra")).alias("copies")
    )


def mix_sources(docs: DataFrame, **settings: float) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text, ...), each as often as the mixture reads it."""
    copies = plan_copies(docs, **settings).filter("copies > 0").select(F.col("doc_id").alias("_id"), "copies")
    repeated = docs.join(copies, docs["doc_id"] == copies["_id"])
    each = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return repeated.withColumn("_copy", each).select(*(docs[c] for c in docs.columns))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading of a document in the mixture of all sources, with its place in random order."""
    plan = plan_copies(read_table(spark, base_dir, "documents")).filter("copies > 0")
    plan = plan.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return plan.select("doc_id", "source", "n_tokens", "weight", "pass", _random("doc_id", "pass", 3).alias("place"))
