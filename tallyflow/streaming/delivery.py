"""One stream of reading lines delivered to a relational table, a search index and a topic.

Each micro-batch is parsed once and feeds all targets.  If the job stops in the middle of a
batch, the batch runs again: the table skips it if it holds the rows, the index replaces
documents by their id, and only the topic can receive messages twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators import parsing
from tallyflow.sinks import jdbc, search, topic, versions


@dataclass(frozen=True)
class Targets:
    """Where readings go.  Each function takes a batch's rows and the number of the batch.

    ``append`` gets ``line_id``, ``name``, ``time`` and ``value`` and must store a batch once;
    ``index`` gets ``line_id``, ``index_name``, ``doc_type`` and ``source`` (JSON) and must replace
    documents of equal ``line_id``; ``publish`` gets ``line_id`` and ``value``.
    """

    append: Callable[[DataFrame, int], object]
    index: Callable[[DataFrame, int], object]
    publish: Callable[[DataFrame, int], object]


def services(
    url: str, table: str, ledger: str, properties: dict[str, str], transact: jdbc.Transaction, index_url: str, brokers: str, topic_name: str, job: str
) -> Targets:
    """A database over JDBC, a search index over HTTP and a Kafka topic.  ``job`` names this stream in the ledger."""
    return Targets(
        lambda rows, batch: jdbc.append_batch(rows.drop("line_id"), url, table, properties, ledger, job, batch, transact),
        lambda docs, _: search.send_bulk(docs, index_url, id_col="line_id"),
        lambda messages, _: topic.write_topic(messages, brokers, topic_name),
    )


def folders(root: str) -> Targets:
    """Versioned tables ``rows``, ``documents`` and ``messages`` below ``root``, to try a stream without services."""

    def keep(name: str) -> Callable[[DataFrame, int], object]:
        return lambda rows, batch: versions.write_version(rows, f"{root}/{name}", batch)

    return Targets(keep("rows"), keep("documents"), keep("messages"))


def deliver_readings(lines: DataFrame, targets: Targets, quarantine: str, checkpoint: str, index_name: str = "test"):
    """A writer that delivers every good reading of a stream of ``line_id``, ``file_name``, ``line_no`` and ``line``.

    Bad lines go to the versioned table ``quarantine`` with their place and reason.
    """

    def each(batch: DataFrame, number: int) -> None:
        parsed = parsing.classify_int_lines(batch).persist()
        try:
            good = parsed.where(F.col("reason").isNull()).select("line_id", "name", "time", "value")
            targets.append(good, number)
            document = F.to_json(F.struct("name", "time", "value")).alias("source")
            targets.index(good.select("line_id", F.lit(index_name).alias("index_name"), F.lit("data").alias("doc_type"), document), number)
            targets.publish(good.select("line_id", parsing.reading_text("name", "time", "value").alias("value")), number)
            bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
            versions.write_version(bad, quarantine, number)
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
