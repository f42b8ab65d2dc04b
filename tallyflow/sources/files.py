"""Folders of text files read as lines with file name and line number.

Lines are UTF-8 and end at line feeds.  A carriage return before the line feed stays part
of the line, as does a byte-order mark at the start of the first line; a final line feed does
not start an extra line, and an empty file has no lines.  Bytes that are not UTF-8 become
replacement characters (U+FFFD).

``read_line_files`` divides large files among tasks.  ``stream_line_files`` reads each new file
in one task, which suits files of thousands of lines as loggers and sensors write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Files that are read through a decompressor; a byte-order mark inside them is lost.
COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"
# The fixed schema of the binary file source: streams need it up front.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def _lines_of_files(files: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "\n\\z", "")
    return (
        files.where(F.col("length") > 0)
        .select(F.col("path").alias("file_name"), F.posexplode(F.split(text, "\n", -1)).alias("_pos", "line"))
        .select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")
    )


def read_line_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the files under ``path``.

    Spark reads a large file in several splits.  A first pass counts the lines of each split,
    and a line's number is its place in its split after all lines of earlier splits.  Both
    passes must cut the files alike: if the cluster's size changes in between and the splits with it,
    the job fails and can be run again (``spark.sql.files.minPartitionNum`` fixes them).
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_size").alias("file_size"),
            # Rises by one from line to line of a split.
            F.monotonically_increasing_id().alias("task_line"),
            F.col("value").alias("line"),
        )
    )
    splits = lines.groupBy("file_name", "split_start", "file_size").agg(
        F.min("task_line").alias("first_line"), F.count("*").alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes")
    )
    file, earlier = Window.partitionBy("file_name"), Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out a byte-order mark, so the lines of such a file fall three bytes short of its size.
    marked = (F.sum("bytes").over(file) <= F.col("file_size") - 2) & ~F.col("file_name").rlike(COMPRESSED)
    numbered = splits.select(
        F.col("file_name").alias("_file"),
        F.col("split_start").alias("_start"),
        "first_line",
        "lines",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        marked.alias("marked"),
    )
    placed = lines.join(numbered, (F.col("file_name") == F.col("_file")) & (F.col("split_start") == F.col("_start")), "left")
    place = F.col("task_line") - F.col("first_line")
    changed = F.raise_error(F.lit("the splits of the files changed while they were read; run the job again")).cast("bigint")
    number = F.when((place >= 0) & (place < F.col("lines")), F.col("lines_before") + place + 1).otherwise(changed)
    text = F.make_valid_utf8("line")
    first = placed.withColumn("line_no", number)
    return first.select("file_name", "line_no", F.when(F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), text)).otherwise(text).alias("line"))


def stream_line_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str = "*"
) -> DataFrame:
    """The same rows as a stream: files landing in ``path`` become new micro-batches."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA).format("binaryFile").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_of_files(reader.load(path))
