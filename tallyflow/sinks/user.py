"""Writing a table through a sink that the user supplies, all rows or none.

A sink says how one task stores its rows with a connection of its own, and how the rows of all
tasks become visible together.  Spark runs the tasks, repeats those that fail, and calls
``publish`` once with the receipts of the tasks that succeeded; if the load fails, it calls
``discard`` instead.  A task that is killed as it ends, or whose machine is lost, can leave rows
where it stored them, but never visible ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tallyflow.sinks.paths import list_names


class Sink:
    """Where a load puts its rows.  Objects are copied to the tasks, so they hold settings, not connections."""

    def open(self, schema: StructType) -> Any:
        """A connection for one task, before its first row."""
        raise NotImplementedError

    def write(self, connection: Any, rows: pa.RecordBatch) -> None:
        """Store rows where nobody sees them yet."""
        raise NotImplementedError

    def close(self, connection: Any) -> str:
        """End a task that succeeded; the receipt says where its rows are."""
        raise NotImplementedError

    def cancel(self, connection: Any) -> None:
        """End a task that failed and remove its rows."""
        raise NotImplementedError

    def publish(self, receipts: list[str]) -> None:
        """Make the rows of all tasks visible in one step."""
        raise NotImplementedError

    def discard(self, receipts: list[str]) -> None:
        """Remove the rows of a load that failed."""
        raise NotImplementedError


@dataclass
class Receipt(WriterCommitMessage):
    text: str


class SinkWriter(DataSourceArrowWriter):
    def __init__(self, sink: Sink, schema: StructType):
        self.sink, self.schema = sink, schema

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Receipt:
        connection = self.sink.open(self.schema)
        try:
            for batch in iterator:
                self.sink.write(connection, batch)
            return Receipt(self.sink.close(connection))
        except BaseException:
            self.sink.cancel(connection)
            raise

    def commit(self, messages: list[Receipt | None]) -> None:
        self.sink.publish([m.text for m in messages if m])

    def abort(self, messages: list[Receipt | None]) -> None:
        self.sink.discard([m.text for m in messages if m])


def save_through(rows: DataFrame, sink: Sink) -> None:
    """Write ``rows`` through ``sink``.  After a failure none of them is visible, and the load can be run again."""
    source = f"user_sink_{uuid.uuid4().hex}"

    class SinkSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source

        def writer(self, schema: StructType, overwrite: bool) -> SinkWriter:
            return SinkWriter(sink, schema)

    rows.sparkSession.dataSource.register(SinkSource)
    rows.write.format(source).mode("append").save()


class ParquetLoads(Sink):
    """A table of Parquet files in a shared folder, to which each load adds all its files at once.

    Readers see the files that a list in ``loads`` names.  A load writes its list last, as one
    file, so a failed or interrupted one leaves nothing that ``read_loads`` returns.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _at(self, name: str) -> tuple[fs.FileSystem, str]:
        if "://" in self.folder or self.folder.startswith("file:"):
            return fs.FileSystem.from_uri(f"{self.folder}/{name}")
        return fs.LocalFileSystem(), f"{self.folder}/{name}"

    def open(self, schema: StructType) -> dict:
        name = f"rows/{uuid.uuid4().hex}.parquet"
        files, path = self._at(name)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        return {"name": name, "out": None}

    def write(self, connection: dict, rows: pa.RecordBatch) -> None:
        if connection["out"] is None:
            files, path = self._at(connection["name"])
            connection["out"] = pq.ParquetWriter(path, rows.schema, filesystem=files)
        connection["out"].write_batch(rows)

    def close(self, connection: dict) -> str:
        if connection["out"] is None:
            return ""
        connection["out"].close()
        return connection["name"]

    def cancel(self, connection: dict) -> None:
        if connection["out"] is not None:
            connection["out"].close()
            self.discard([connection["name"]])

    def publish(self, receipts: list[str]) -> None:
        files, path = self._at(f"loads/{uuid.uuid4().hex}.json")
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        # Written under another name first: readers pass over names that start with a dot.
        folder, name = path.rsplit("/", 1)
        with files.open_output_stream(f"{folder}/.{name}") as out:
            out.write(json.dumps([r for r in receipts if r]).encode())
        files.move(f"{folder}/.{name}", path)

    def discard(self, receipts: list[str]) -> None:
        for name in filter(None, receipts):
            files, path = self._at(name)
            files.delete_file(path)


def read_loads(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The rows of all loads that finished."""
    lists = [f"{folder}/loads/{n}" for n in list_names(spark, f"{folder}/loads") if n.endswith(".json") and not n.startswith(".")]
    names = [name for _, text in spark.sparkContext.wholeTextFiles(",".join(lists)).collect() for name in json.loads(text)] if lists else []
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for name in names])
