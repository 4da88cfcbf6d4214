"""Quality scores by similarity-weighted votes of labelled neighbours.

Texts are TF-IDF vectors of their words and character shapes, projected on the leading
singular vectors of the labelled rows (latent semantic analysis). Each document is
compared with all labelled vectors by blocked matrix products, and its nearest ones
vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.features import described, inverse_frequency, opened, tf_idf, word_and_shape_grams
from graphloom.llm.text import fold, read_table, slices
from graphloom.session import cut_lineage

BITS = 12
PREDICTED_FROM = 0.3


@dataclass
class Neighbours:
    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _unit(rows: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norm > 1e-9, norm, 1)


def _times_gram(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """X'X times ``basis`` for the features X of ``rows``; each task sends one such product."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in batches:
            x = opened(batch.column("features"), np.float16, len(basis)).astype(np.float32)
            total += x.T @ (x @ basis)
        yield pa.RecordBatch.from_pydict({"product": [total.tobytes()]})

    products = rows.select("features").mapInArrow(multiply, "product binary").collect()
    return sum((np.frombuffer(r.product, np.float32).reshape(basis.shape) for r in products), np.zeros_like(basis))


def _leading(rows: DataFrame, cells: int, dimensions: int) -> np.ndarray:
    """The leading right singular vectors of the rows' features as columns, by subspace iteration."""
    basis = np.random.default_rng(0).normal(size=(cells, 2 * dimensions)).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(_times_gram(rows, basis))[0]
    _, vectors = np.linalg.eigh(basis.T @ _times_gram(rows, basis))
    return np.ascontiguousarray(basis @ vectors[:, ::-1][:, :dimensions]).astype(np.float32)


def _projected(rows: DataFrame, projection: np.ndarray) -> pa.Table:
    """(doc_id, label, vector) of the rows in the order of their ids."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = opened(batch.column("features"), np.float16, len(projection)).astype(np.float32)
            vectors = pa.array([v.tobytes() for v in x @ projection], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), vectors], ["doc_id", "label", "vector"])

    return rows.mapInArrow(project, "doc_id long, label string, vector binary").toArrow().sort_by("doc_id")


def learn(docs: DataFrame, labels: DataFrame, most: int = 8192, dimensions: int = 48) -> Neighbours | None:
    """Latent vectors of labelled rows; None if there are none.

    ``docs`` (doc_id, text) gives the document frequencies, over all rows. ``labels``
    (doc_id, quality) names the voters: ``most`` rows at most, chosen by a hash of
    their ids. That bound is also the bound of what is broadcast.
    """
    count = word_and_shape_grams(BITS)
    idf = inverse_frequency(docs, count, BITS)
    voters = labels.filter("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    voters = voters.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = described(docs.select("doc_id", "text").join(voters, "doc_id"), "quality", count, idf)
    # A bounded table, in few parts since each sends a product of the basis.
    rows = cut_lineage(rows.repartition(8, "doc_id").sortWithinPartitions("doc_id"))
    if rows.isEmpty():
        return None
    projection = _leading(rows, len(idf), dimensions)
    found = _projected(rows, projection)
    vectors = opened(found["vector"], np.float32, dimensions)
    return Neighbours(idf, projection, _unit(vectors), np.array(found["label"].to_pylist(), np.float32))


def vote(known: Neighbours, features: np.ndarray, nearest: int = 24) -> np.ndarray:
    """Share of label 1 among the nearest voters, each weighted by its squared cosine."""
    cosine = _unit(features @ known.projection) @ known.vectors.T
    nearest = min(nearest, len(known.labels))
    who = np.argpartition(-cosine, nearest - 1, axis=1)[:, :nearest]
    weight = np.maximum(np.take_along_axis(cosine, who, axis=1), 0).astype(np.float64) ** 2
    prior = float(known.labels.mean())
    return ((weight * known.labels[who]).sum(axis=1) + 0.01 * prior) / (weight.sum(axis=1) + 0.01)


def score_quality(docs: DataFrame, known: Neighbours | None) -> DataFrame:
    """(doc_id, score, predicted) for each row of ``docs`` (doc_id, text).

    A null or empty text resembles no voter and gets the share of label 1 among all
    voters; without voters every score is 0.5. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters, count = shared.value, word_and_shape_grams(BITS)
        for batch in batches:
            for texts in slices(batch.column("text")):
                scores = np.full(len(texts), 0.5)
                if voters is not None:
                    features = tf_idf(count(texts), voters.idf)
                    for at in range(0, len(features), 256):
                        scores[at : at + 256] = vote(voters, features[at : at + 256])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(np.clip(scores, 0, 1))],
                    ["doc_id", "score"],
                )

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int"))


def keep_good(docs: DataFrame, known: Neighbours | None) -> DataFrame:
    """The rows of ``docs`` that are predicted to be of good quality."""
    good = score_quality(docs, known).filter("predicted = 1").select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    known = learn(docs, read_table(spark, base_dir, "labels").filter(fold("doc_id", 5) != 0))
    return score_quality(docs, known).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted"
    )
