"""Positions of pattern matches in a text, by built-in functions.

A span is a struct of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find_spans(text: Column, kind: str, pattern: str, where: Column | None = None) -> Column:
    """The leftmost non-overlapping matches of ``pattern``, in order.

    Splitting the text at the same pattern gives what lies between the matches, so the
    lengths of both add up to positions.  ``where`` is a cheap test that every text with a
    match passes.
    """
    regex = F.lit(pattern)

    def step(state: Column, i: Column) -> Column:
        value = F.get(state["values"], i)
        start = state["at"] + F.length(F.get(state["gaps"], i))
        end = start + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(
            state["values"].alias("values"),
            state["gaps"].alias("gaps"),
            end.alias("at"),
            F.array_append(state["found"], span).cast(f"array<{SPAN}>").alias("found"),
        )

    def located(values: Column) -> Column:
        begin = F.struct(
            values.alias("values"), F.split(text, pattern).alias("gaps"), F.lit(0).alias("at"), no_spans().alias("found")
        )
        walked = F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), begin, step, lambda state: state["found"])
        return F.when(F.size(values) > 0, walked).otherwise(no_spans())

    values = F.regexp_extract_all(text, regex, F.lit(0))
    found = F.element_at(F.transform(F.array(values), located), 1)
    return found if where is None else F.when(where, found).otherwise(no_spans())


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, then by the order of ``kinds``."""
    place = lambda s: F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), place(s).alias("b"), s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; ``spans`` are in order and may overlap."""

    def step(state: Column, span: Column) -> Column:
        between = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] < state["at"], F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.concat(state["out"], between, mark).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    folded = F.aggregate(spans, begin, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    return F.when(F.size(spans) > 0, folded).otherwise(text)
