"""Raw text files stored one row per physical line (path, line_no, bytes).

Lines are ISO-8859-1 text; decoding happens in the JVM. The loader decides
by extension which files are Pajek graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A path's extension: the characters after its last '.', when they are all
# letters, digits or '_'.
EXTENSION_PATTERN = r"\.([A-Za-z0-9_]+)$"


def decoded_lines(source_lines: DataFrame) -> DataFrame:
    """path, line_no, text (ISO-8859-1 decoded); re-sent copies of a line once."""
    return source_lines.dropDuplicates(["path", "line_no"]).select(
        "path", "line_no", F.decode(F.col("bytes"), "ISO-8859-1").alias("text")
    )


def file_kinds(source_lines: DataFrame) -> DataFrame:
    """path, extension, kind ('pajek' for .net in any case, 'no_extension', 'not_pajek')."""
    ext = F.regexp_extract("path", EXTENSION_PATTERN, 1)
    ext = F.when(ext == "", F.lit(None)).otherwise(ext)
    paths = source_lines.select("path").distinct()
    return paths.select(
        "path",
        ext.alias("extension"),
        F.when(ext.isNull(), "no_extension")
        .when(F.lower(ext) == "net", "pajek")
        .otherwise("not_pajek")
        .alias("kind"),
    )


def file_lines(source_lines: DataFrame, prefix: str) -> DataFrame:
    """Decoded lines of the files whose path starts with ``prefix``."""
    return decoded_lines(source_lines.filter(F.col("path").startswith(prefix)))


def from_text_files(spark, paths: list[str]) -> DataFrame:
    """Read real text files into the (path, line_no, bytes) form.

    Lines are read as raw bytes per file with Spark's binary-file source and
    split on newlines by the JVM; a file is read by one task, so this suits
    graph files of moderate size. Large edge sets belong in Parquet tables.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    lines = files.select(
        "path",
        F.posexplode(F.split(F.decode("content", "ISO-8859-1"), "\n")).alias("pos", "text"),
    )
    return lines.select(
        "path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.encode(F.regexp_replace("text", "\r$", ""), "ISO-8859-1").alias("bytes"),
    )
