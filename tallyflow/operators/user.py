"""Operators that run user-supplied Python functions.

Built-in column expressions cover the fixed jobs; these adapters are for
logic a user writes: a fold of two records, a function over all records of
a key and window, and a keyed process with state and event-time timers.
Rows reach the functions as pandas data in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues
from pyspark.sql.types import StructField, StructType

Reducer = Callable[[tuple, tuple], tuple]


def running_reduce(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fields: Sequence[str],
    fn: Reducer,
    schema: str | StructType,
) -> DataFrame:
    """Fold each key's rows in ``order`` with ``fn(acc, row)``, emitting every step.

    ``acc`` and ``row`` are tuples of ``fields``; a key's first row passes
    through unchanged.  Output rows are the order columns of the current row
    followed by the fold result, as described by ``schema``.  The fold need not
    be associative, so each key is folded in one task: rows are hash
    partitioned by key and sorted, and the fold streams through them batch by
    batch, carrying only the accumulator between batches.
    """
    order = list(order)
    fields = list(fields)
    cols = list(dict.fromkeys([key, *order, *fields]))
    parted = df.select(*cols).repartition(key).sortWithinPartitions(key, *order)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    # Positional names while folding: order and field names may overlap.
    slots = [f"_c{i}" for i in range(len(schema.fields))]
    slot_schema = StructType(
        [StructField(n, f.dataType, True) for n, f in zip(slots, schema.fields, strict=True)]
    )
    first_key = object()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = first_key, None
        for pdf in batches:
            keys = pdf[key].tolist()
            ords = pdf[order].itertuples(index=False, name=None)
            vals = pdf[fields].itertuples(index=False, name=None)
            out = []
            for k, o, v in zip(keys, ords, vals, strict=True):
                acc = v if k != current else tuple(fn(acc, v))
                current = k
                out.append((*o, *acc))
            yield pd.DataFrame(out, columns=slots)

    return parted.mapInPandas(run, slot_schema).toDF(*[f.name for f in schema.fields])


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    size_ms: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``fn`` once with all rows of each key and epoch-aligned window of ``size_ms``.

    The group's rows carry ``window_start_ms`` and ``window_end_ms``.  Rows
    are hash partitioned by group and sorted, and each task streams through
    its Arrow batches, cutting them into groups (a group that runs past the
    end of a batch is completed from the next one).  One Arrow stream per task
    instead of one per group keeps the per-group cost to the call of ``fn``.
    A group is one pandas frame in one task, so ``fn`` should suit a window's
    worth of a key's rows; incremental counts belong in ``groupBy().agg``.
    """
    t = F.col(time_ms)
    start = t - F.pmod(t, F.lit(size_ms).cast("bigint"))
    staged = df.withColumn("window_start_ms", start).withColumn(
        "window_end_ms", F.col("window_start_ms") + size_ms
    )
    group_cols = [*keys, "window_start_ms"]
    parted = staged.repartition(*group_cols).sortWithinPartitions(*group_cols)
    out_schema = StructType.fromDDL(schema)
    out_names = [f.name for f in out_schema.fields]

    def starts(pdf: pd.DataFrame) -> np.ndarray:
        """Positions where a new group begins in rows sorted by the group columns."""
        keys = pdf[group_cols]
        missing = keys.isna()
        filled = keys.astype(object).where(~missing, "")
        changed = (filled.ne(filled.shift()) | missing.ne(missing.shift())).any(axis=1).to_numpy()
        changed[0] = True
        return np.flatnonzero(changed)

    def key_at(pdf: pd.DataFrame, row: int) -> tuple:
        return tuple(None if pd.isna(v) else v for v in pdf[group_cols].iloc[row])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only a batch's first group can continue the previous batch's last
        # group, and only its last group can run into the next batch; the
        # pieces of such a group are joined once, when it is complete.
        pending: list[pd.DataFrame] = []
        pending_key: tuple = ()
        for pdf in batches:
            if pdf.empty:
                continue
            bounds = [*starts(pdf), len(pdf)]
            segments = [pdf.iloc[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            results = []
            if pending and key_at(pdf, 0) == pending_key:
                pending.append(segments.pop(0))
            if segments:
                if pending:
                    results.append(fn(pd.concat(pending, ignore_index=True)))
                pending = [segments.pop()]
                pending_key = key_at(pdf, len(pdf) - 1)
                results.extend(fn(seg) for seg in segments)
            if results:
                yield pd.concat(results, ignore_index=True)[out_names]
        if pending:
            yield fn(pd.concat(pending, ignore_index=True))[out_names]

    return parted.mapInPandas(run, out_schema)


def keyed_process(
    stream: DataFrame,
    keys: Sequence[str],
    event_time: str,
    logic: StatefulProcessor,
    output_schema: str,
    watermark_delay: str = "0 seconds",
) -> DataFrame:
    """Run a Spark ``StatefulProcessor`` over a stream keyed by ``keys``, with event-time timers.

    The watermark trails the timestamp column ``event_time`` by ``watermark_delay`` and fires
    timers, but drops nothing: late rows reach the processor as well.  It sees ``event_time`` in
    epoch milliseconds.  Start the query with ``session.rocksdb_state``, which such state needs.
    """
    timed = stream.withWatermark(event_time, watermark_delay)
    # Spark drops late rows by the marked column, so it stays behind.
    plain = timed.select(*[F.unix_millis(c).alias(c) if c == event_time else F.col(c) for c in timed.columns])
    return plain.groupBy(*keys).transformWithStateInPandas(logic, output_schema, "append", "EventTime")


class CountWithTimeout(StatefulProcessor):
    """Count a key's records; report ``(name, count, fired_at_ms)`` once the key has been silent for ``timeout_ms``.

    Each record moves the deadline to its own time plus the timeout.  Records of one batch come
    together, so a silence between two of them is decided by the later one, and any other by a
    timer.  ``order`` sorts records by arrival.  With ``offset`` (a partition and an offset column,
    rising by arrival in each partition) a record that is read again does not count again.
    Counts are never reset.
    """

    output_schema = "name STRING, count LONG, fired_at_ms LONG"

    def __init__(self, time_col: str, order: Sequence[str], offset: tuple[str, str] | None = None, timeout_ms: int = 60000):
        self.time_col, self.order, self.offset, self.timeout_ms = time_col, list(order), offset, timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "count LONG, last_time LONG, reported BOOLEAN")
        self.read = handle.getMapState("read", "part LONG", "offset LONG")

    def _unread(self, rows: pd.DataFrame) -> pd.DataFrame:
        part, offset = self.offset
        rows = rows.drop_duplicates([part, offset])
        before = {p: self.read.getValue((p,))[0] for p in rows[part].unique().tolist() if self.read.containsKey((p,))}
        rows = rows[rows[offset] > rows[part].map(before).fillna(-1)]
        for p, latest in rows.groupby(part)[offset].max().items():
            self.read.updateValue((int(p),), (int(latest),))
        return rows

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        if self.offset:
            new = self._unread(new)
        if new.empty:
            return
        count, last, reported = self.total.get() if self.total.exists() else (0, None, True)
        times = new[self.time_col].tolist()
        ends = []
        for time in times:
            if not reported and time > last + self.timeout_ms:
                ends.append((key[0], count, last + self.timeout_ms))
            count, last, reported = count + 1, time, False
        self.total.update((count, last, reported))
        self.handle.registerTimer(last + self.timeout_ms)
        if ends:
            yield pd.DataFrame(ends, columns=["name", "count", "fired_at_ms"])

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        count, last, reported = self.total.get()
        # Deadlines that a later record moved pass silently.
        if not reported and expiredTimerInfo.getExpiryTimeInMs() == last + self.timeout_ms:
            self.total.update((count, last, True))
            yield pd.DataFrame({"name": [key[0]], "count": [count], "fired_at_ms": [last + self.timeout_ms]})

    def close(self) -> None:
        pass
