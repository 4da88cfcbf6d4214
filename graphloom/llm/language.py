"""Language identification by sparse multinomial logistic regression.

Texts are TF-IDF vectors of hashed character n-grams. The weights are trained with
follow-the-regularised-leader, whose elastic-net penalty leaves most of them at
zero, and a temperature fitted on rows kept apart makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.features import described, inverse_frequency, letter_grams, opened, tf_idf
from graphloom.llm.text import fold, read_table, slices

BITS = 12
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def follow_leader(
    x: np.ndarray, y: np.ndarray, rows: np.ndarray, classes: int, alpha: float = 0.5, beta: float = 1.0,
    l1: float = 0.02, l2: float = 0.1, epochs: int = 6, batch: int = 16,
) -> np.ndarray:
    """Weights (features x classes) after ``epochs`` passes over the given rows in mixed order."""
    z = np.zeros((x.shape[1], classes), np.float32)
    n = np.zeros_like(z)

    def leader() -> np.ndarray:
        w = (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2)
        return np.where(np.abs(z) <= l1, 0, w).astype(np.float32)

    order = np.random.default_rng(7)
    target = np.eye(classes, dtype=np.float32)[y]
    for _ in range(epochs):
        mixed = order.permutation(rows)
        for at in range(0, len(mixed), batch):
            some = mixed[at : at + batch]
            w, seen = leader(), x[some].astype(np.float32)
            gradient = seen.T @ (_softmax(seen @ w) - target[some])
            change = (np.sqrt(n + gradient**2) - np.sqrt(n)) / alpha
            z += gradient - change * w
            n += gradient**2
    return leader()


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the smallest log loss, by a search over its logarithm."""
    scales = np.exp(np.linspace(-4, 3, 141))
    if not len(y):
        return 1.0
    loss = [-np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in scales]
    return float(scales[int(np.argmin(loss))])


def train(docs: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang); None if no row has a language.

    Document frequencies cover all rows; the regression is fitted on ``per_language`` rows
    of each language on average, or all if it has fewer, chosen by a hash of their ids.
    """
    count = letter_grams(BITS)
    idf = inverse_frequency(docs, count, BITS)
    known = docs.filter("lang is not null").select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((per_language / F.count("*")).alias("share"))
    chosen = known.join(share, "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    rows = described(chosen, "lang", count, idf).toArrow().sort_by("doc_id")
    labels = rows["label"].to_pylist()
    if not labels:
        return None
    x = opened(rows["features"], np.float16, len(idf))
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    apart = np.random.default_rng(3).random(len(y)) < 0.2
    weights = follow_leader(x, y, np.flatnonzero(~apart), len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(x[apart].astype(np.float32) @ weights, y[apart]))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text).

    A null text, one without any letter, and every text if nothing was learned get
    ``und`` and score 0. An empty table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count = shared.value, letter_grams(BITS)
        for batch in batches:
            for texts in slices(batch.column("text")):
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if known is not None:
                    logits = tf_idf(count(texts), known.idf) @ known.weights
                    chance = _softmax(logits.astype(np.float64) / known.temperature)
                    best = chance.argmax(axis=1)
                    for k, (begin, end) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
                        if _has_letter(texts.data[begin:end]):
                            names[k], scores[k] = known.languages[best[k]], chance[k, best[k]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(names), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _has_letter(data: np.ndarray) -> bool:
    """Whether the UTF-8 bytes hold a letter of any script."""
    low = data | 32
    if ((low >= 97) & (low <= 122)).any():
        return True
    return any(c.isalpha() for c in data[data >= 128].tobytes().decode("utf-8", "replace"))


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: float = 0.35) -> DataFrame:
    """The rows of ``docs`` whose language is told with a score of at least ``least``."""
    told = identify(docs, model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return docs.join(told.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def identified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    model = train(docs.filter(fold("doc_id", 3) != 1))
    return identify(docs, model).withColumn("held_out", fold("doc_id", 3) == 1).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
