"""From raw documents to packed training sequences.

Documents without a recognisable language go, then those of poor quality, then all but
one of each near-duplicate family. The sources of what is left are mixed to flatter
weights, and the mixture is packed into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.llm import jaccard_join, language, packing, quality, source_mixing
from graphloom.llm.encoding import vocabulary
from graphloom.llm.text import read_table
from graphloom.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told; null texts and texts without letters go."""
    return language.keep_identified(docs, language.train(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be of poor quality."""
    return quality.keep_good(docs, quality.learn(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each family of five-word shingle sets with similarity 0.8 or more."""
    return jaccard_join.one_per_family(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources reads them."""
    return source_mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all token ids in sequences of at most 1024."""
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        return packing.pack(docs, f.read())


STAGES = [
    ("identify_language", identify_language),
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written and read again."""
    docs, path = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
