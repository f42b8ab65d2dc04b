"""Reading the corpus table and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import checkpoint_root
from tallyflow.sources.tables import table_path

# Bits in which ``likely_among`` marks keys, in words of 64: at most some ten MB for a task.
KEY_BITS = 1 << 25
# Tasks for each core in ``no_finer_than``, so that a slow one does not hold up the others.
TASKS_PER_CORE = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``, which all executors share."""
    return f"{checkpoint_root(spark)}/tallyflow-llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs no earlier stage, and gives the
    planner the real size of the table, so that it broadcasts only what is small.
    The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def no_finer_than(df: DataFrame, source: DataFrame) -> DataFrame:
    """``df`` in at most as many partitions as ``source`` has files, but enough for all cores.

    For use before ``stored``: a shuffle deals even a few rows to all its partitions, and
    writing a file for each takes far longer than the rows themselves.  ``source`` is a stored
    table of about the size of ``df`` or larger, so partitions grow in number with the data.
    Not for what Python functions return after a shuffle: a task keeps their buffers for every
    partition it takes over.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(len(source.inputFiles()), TASKS_PER_CORE * cores))


def whole_text(column: str = "text"):
    """The text as a column, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def likely_among(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in that column of ``keys``, and a few others.

    For use before a join that needs few rows of a large table, so that the others are not
    shuffled.  Every task gets a bitmap of the hashed keys.  Its size is bounded: more keys let
    more of the other rows through, and the join drops those.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(KEY_BITS))
    word, place = F.shiftright(bit, 6).alias("key_word"), F.pmod(bit, F.lit(64)).cast("int")
    marks = keys.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("mark"))
    marks = marks.groupBy("key_word").agg(F.bit_or("mark").alias("key_marks"))
    return df.select("*", word).join(F.broadcast(marks), "key_word").where(F.getbit("key_marks", place) == 1).select(df.columns)
