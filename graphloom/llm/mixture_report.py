"""What mixing sources to flatter weights does to the languages of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.text import read_table


def language_shares(docs: DataFrame) -> DataFrame:
    """Per source and language of ``docs`` (text, source, lang): its share of all tokens before and after mixing.

    A source weighs as much as the root of its token count; its languages keep their
    proportions. Tokens are runs of characters other than Unicode white space. Sources and
    languages are taken as stored, and null is one of them; pairs without tokens and empty
    tables give no rows, and other columns are ignored.
    """
    words = F.filter(F.split("text", r"\p{IsWhite_Space}+"), lambda w: w != "")
    counted = docs.select("source", "lang", F.size(words).alias("n")).filter("n > 0")
    pairs = counted.groupBy("source", "lang").agg(F.sum("n").alias("tokens"))
    sources = pairs.groupBy("source").agg(F.sum("tokens").alias("of_source"))
    totals = sources.agg(F.sum("of_source").alias("every"), F.sum(F.sqrt("of_source")).alias("roots"))
    sources = sources.withColumnRenamed("source", "name").crossJoin(F.broadcast(totals))  # one row of totals
    weight = F.sqrt("of_source") / F.col("roots")
    return pairs.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "lang", "tokens",
        (F.col("tokens") / F.col("every")).alias("share_before"),
        (weight * F.col("tokens") / F.col("of_source")).alias("share_after"),
    )


def source_mixture_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shares of all documents' sources and languages."""
    return language_shares(read_table(spark, base_dir, "documents"))
