"""How much of each graph's weekly traffic stays within known groups, kept current as links arrive.

Every distinct usable link counts once, in the week of its observation, however late it or
a copy of it comes. So the stream remembers all links it has counted; that state lies in its
checkpoint, spread over the shuffle partitions, and grows with the number of distinct links.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import cleaning, quality
from graphloom.session import cut_lineage, file_stream, scratch_path
from graphloom.sources.tables import read_table, table_pattern

WEEK = ["graph_id", "scheme", "week"]


def weekly_mixing(links: DataFrame, partitions: DataFrame) -> DataFrame:
    """Links inside, across and beyond the groups per partition and week that starts on Monday.

    ``links`` may be a stream. partitions: graph_id, scheme, node_id, group_id, one row per vertex.
    """
    week = F.to_date(F.date_trunc("week", "observed_at")).alias("week")
    schemes = partitions.select("graph_id", "scheme").distinct()
    rows = cleaning.valid_links(links).select("graph_id", "src", "dst", week).join(schemes, "graph_id")
    for end in ("src", "dst"):
        groups = partitions.select("graph_id", "scheme", F.col("node_id").alias(end), F.col("group_id").alias(f"{end}_group"))
        rows = rows.join(groups, ["graph_id", "scheme", end], "left")
    same = F.col("src_group") == F.col("dst_group")  # null if an end has no group
    counts = rows.groupBy(*WEEK).agg(
        F.count_if(same).alias("inside"), F.count_if(~same).alias("across"), F.count_if(same.isNull()).alias("unlisted")
    )
    grouped = F.col("inside") + F.col("across")
    return counts.withColumn("inside_share", F.when(grouped > 0, F.col("inside") / grouped))


def streaming_group_mixing(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Weekly mixing of all reference partitions after all stored links have been read as a stream.

    Started again with the same ``state_dir``, it goes on behind the last file it has counted.
    """
    state_dir = state_dir or scratch_path(spark, "group-mixing")
    source = table_pattern(base_dir, "links")
    partitions = cut_lineage(quality.reference_partition(read_table(spark, base_dir, "groupings")))    # each batch reads it

    def publish(counts: DataFrame, epoch: int) -> None:
        # A batch that is run again after a stop writes a folder of its own; its commit names it.
        folder = f"b{epoch:08d}-{uuid.uuid4().hex}"
        counts.write.parquet(f"{state_dir}/{folder}")
        commit = spark.range(1).select(F.lit(epoch).alias("epoch"), F.lit(folder).alias("folder"))
        commit.coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")

    mixing = weekly_mixing(file_stream(spark, source, files_per_batch), partitions)
    mixing.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", f"{state_dir}/progress"
    ).trigger(availableNow=True).start().awaitTermination()
    last = spark.read.parquet(f"{state_dir}/commits").orderBy(F.desc("epoch")).first()
    return spark.read.parquet(f"{state_dir}/{last.folder}")
