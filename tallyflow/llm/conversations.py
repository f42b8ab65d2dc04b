"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A good conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  The repair is the cheapest list of edits that makes one: keep a turn, give
it another role, delete it, or insert an empty turn.  Among equally cheap lists it is the
first in ASCII order of the edits' initials (D, I, K, R).

The search is a dynamic program from the last turn to the first over four states: nothing
yet, or the role of the last turn kept.  Its costs are stored at checkpoints only.  Blocks
between checkpoints grow by one turn each, so n turns have about sqrt(2n) checkpoints and no
longer block than that.  A first pass reduces each block to the cost from each state to each
other, these give the costs at the checkpoints, and a second pass computes a block's costs
again while it walks forward.  Blocks are independent rows, so a conversation of any length is
spread over many tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyflow.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
ROLES = (None, "system", "user", "assistant")
# The state after the turn that is due: a user turn, or an assistant turn after a user turn.
DUE = (2, 2, 3, 2)
# What is missing at the end of a conversation, by state.
MISSING = (0, 2, 1, 0)
# Sorts after every part of a table.
AFTER_ALL = 2**31 - 1
BLOCK = ["conv_id", "part", "block"]
STEPS = "array<struct<edit:string,role:string,times:long,fault:string>>"


def kept_state(state: int, initial: str) -> int | None:
    """The state after a turn kept with its role, if the role may stand there."""
    if initial == "s" and state == 0:
        return 1
    return DUE[state] if initial == (ROLES[DUE[state]] or "")[0] else None


def with_inserts(costs: list[float]) -> list[float]:
    """Costs from each state when empty turns may come first."""
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return [min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant]


def turn_options(turn: dict, state: int, ahead: list[float]) -> Iterator[tuple[str, int, float]]:
    """Ways to deal with a turn, in ASCII order: edit, next state, cost to the end."""
    yield "D", state, DELETE + ahead[state]
    if turn["fault"] not in ("blank", "duplicate"):
        extra = TRUNCATED if turn["fault"] == "truncated" else 0
        kept = kept_state(state, turn["initial"])
        if kept is not None:
            yield "K", kept, extra + ahead[kept]
        yield "R", DUE[state], REROLE + extra + ahead[DUE[state]]


def costs_before(turn: dict, ahead: list[float]) -> list[float]:
    """The least cost to the end from each state before a turn; its further copies are deleted."""
    more = DELETE * (turn["copies"] - 1)
    return with_inserts([more + min(cost for _, _, cost in turn_options(turn, state, ahead)) for state in range(4)])


def block_costs(turns: list[dict]) -> list[list[float]]:
    """The least cost of a block from each state before it to each state after it."""
    columns = []
    for end in range(4):
        costs = [0.0 if state == end else math.inf for state in range(4)]
        for turn in reversed(turns):
            costs = costs_before(turn, costs)
        columns.append(costs)
    return [list(row) for row in zip(*columns)]


def checkpoint_costs(blocks: list[list[list[float]]]) -> list[list[float]]:
    """The least cost to the end of the conversation after each of its blocks, from each state."""
    ahead = [float(INSERT * n) for n in MISSING]
    found = []
    for costs in reversed(blocks):
        found.append(ahead)
        ahead = [min(a + b for a, b in zip(row, ahead)) for row in costs]
    return found[::-1]


def walk_block(turns: list[dict], ahead: list[float], state: int) -> tuple[list[list[dict]], int]:
    """The edits of each turn of a block entered in ``state``, and the state after it."""
    costs = [ahead]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    edits = []
    for i, turn in enumerate(turns, 1):
        here, after, steps = costs[-i], costs[-i - 1], []
        more, fault = DELETE * (turn["copies"] - 1), turn["fault"]
        while True:
            options = {edit: (to, more + cost) for edit, to, cost in turn_options(turn, state, after)}
            options["I"] = (DUE[state], INSERT + here[DUE[state]])
            edit = min(e for e, (_, cost) in options.items() if cost == here[state])
            state = options[edit][0]
            steps.append({"edit": edit, "role": ROLES[state] if edit in "IR" else None, "times": 1, "fault": None if edit == "I" else fault})
            if edit != "I":
                break
        if turn["copies"] > 1:
            steps.append({"edit": "D", "role": None, "times": turn["copies"] - 1, "fault": "blank" if fault == "blank" else "duplicate"})
        edits.append(steps)
    return edits, state


def enter_blocks(exits: list[list[int]]) -> list[int]:
    """The state in which each block of a conversation is entered, and the last one at the end."""
    states = [0]
    for after in exits:
        states.append(after[states[-1]])
    return states


def _row_function(function: Callable, schema: str, *columns: str) -> Column:
    """``function`` of each row's values, in Arrow batches."""
    kind = to_arrow_type(DataType.fromDDL(schema))

    def call(*arrays: pa.Array) -> pa.Array:
        return pa.array([function(*values) for values in zip(*(a.to_pylist() for a in arrays))], kind)

    return F.arrow_udf(call, schema)(*columns)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of ``copies`` and first ``fault``: blank, duplicate, truncated or none.

    A null role or text counts as one space, and an empty role fits nowhere.  Turns are in order of ``turn`` (nulls first), then
    role, then text; a duplicate repeats the role and text of an earlier turn.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    distinct = filled.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    first = distinct.groupBy("conv_id", "role", "text").agg(F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first"))
    # Joined on all columns of a turn, so that no key repeats on either side.
    d, f = distinct.alias("d"), first.select("conv_id", "role", "text", F.col("first.turn").alias("turn"), F.lit(True).alias("is_first")).alias("f")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("conv_id", "turn", "role", "text")]
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    joined = d.join(f, same[0] & same[1] & same[2] & same[3], "left")
    return joined.select("d.*", "is_first").withColumn("fault", fault).drop("is_first")


def in_blocks(turns: DataFrame) -> DataFrame:
    """``turns`` with their place: ``part`` of the sorted table, ``block`` and ``at`` within the conversation there.

    Ranges of the sorted table split a long conversation between tasks.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    ranged = turns.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id())
    at = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order)).cast("long")
    # Blocks of 1, 2, 3, ... turns.
    block = F.ceil((F.sqrt(8 * F.col("at") + 1) - 1) / 2)
    return ranged.withColumn("at", at).withColumn("block", block)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, one row for each edit.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, the order columns ``part``, ``at`` and ``step``, ``edit`` (one of D, I, K, R),
    ``times`` (a turn found several times is deleted as often), ``role`` and ``text`` after the
    edit (null if deleted), and for edits of an existing turn ``turn``, ``found_role`` and its
    ``fault``.  An empty table gives no rows.
    """
    placed = stored(in_blocks(faulty_turns(turns)), "turns")
    turn = F.struct("at", F.substring("role", 1, 1).alias("initial"), "fault", "copies")
    blocks = placed.groupBy(*BLOCK).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    costs = _row_function(block_costs, "array<array<double>>", "turns")
    ordered = F.array_sort(F.collect_list(F.struct("part", "block", "costs")))
    ahead = _row_function(checkpoint_costs, "array<array<double>>", "blocks.costs")
    checkpoints = (
        blocks.select(*BLOCK, costs.alias("costs"))
        .groupBy("conv_id")
        .agg(ordered.alias("blocks"))
        .select("conv_id", F.explode(F.arrays_zip("blocks", ahead.alias("ahead"))).alias("b"))
        .select("conv_id", "b.blocks.part", "b.blocks.block", "b.ahead")
    )

    def walks(turns: list[dict], ahead: list[float]) -> dict:
        found = [walk_block(turns, ahead, state) for state in range(4)]
        return {"edits": [edits for edits, _ in found], "exits": [state for _, state in found]}

    walked = stored(
        blocks.join(checkpoints, BLOCK).select(*BLOCK, _row_function(walks, f"struct<edits:array<array<{STEPS}>>,exits:array<int>>", "turns", "ahead").alias("walk")),
        "walks",
    )
    ordered = F.array_sort(F.collect_list(F.struct("part", "block", F.col("walk.exits").alias("exits"))))
    conversations = walked.groupBy("conv_id").agg(ordered.alias("blocks")).withColumn("states", _row_function(enter_blocks, "array<int>", "blocks.exits"))
    entered = conversations.select("conv_id", F.posexplode("blocks").alias("i", "b"), "states").select(
        "conv_id", "b.part", "b.block", F.get("states", F.col("i")).alias("state")
    )
    # A block is one longer than the one before it.
    first_at = (F.col("block") * (F.col("block") - 1) / 2).cast("long") + 1
    chosen = (
        walked.join(entered, BLOCK)
        .select("conv_id", "part", first_at.alias("first_at"), F.posexplode(F.get("walk.edits", F.col("state"))).alias("i", "steps"))
        .select("conv_id", "part", (F.col("first_at") + F.col("i")).alias("at"), "steps")
    )
    inserted, deleted = F.col("s.edit") == "I", F.col("s.edit") == "D"
    edits = placed.join(chosen, ["conv_id", "part", "at"]).select("*", F.posexplode("steps").alias("step", "s"))
    edited = edits.select(
        "conv_id",
        "part",
        "at",
        "step",
        "s.edit",
        "s.times",
        F.when(~deleted, F.coalesce("s.role", "role")).alias("role"),
        F.when(inserted, "").when(~deleted, F.col("text")).alias("text"),
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(~inserted, F.col("role")).alias("found_role"),
        "s.fault",
    )
    # Turns still due after the last one.
    due = F.when(F.element_at("states", -1) == 1, F.array(F.lit("user"), F.lit("assistant"))).when(F.element_at("states", -1) == 2, F.array(F.lit("assistant")))
    missing = conversations.select("conv_id", F.lit(AFTER_ALL).alias("part"), F.lit(0).cast("long").alias("at"), F.posexplode(due).alias("step", "role")).select(
        "*", F.lit("I").alias("edit"), F.lit(1).cast("long").alias("times"), F.lit("").alias("text")
    )
    return edited.unionByName(missing, allowMissingColumns=True)


def conversation_summary(edits: DataFrame) -> DataFrame:
    """One row for each conversation with a row in ``edits``, as ``repair`` returns them.

    Counts the faults, the missing turn numbers (``gaps``) and the neighbours whose roles do not
    follow each other (``illegal``), and gives the cost of the repair, the initials of its edits
    (``audit``) and a digest of the repaired conversation.  Rows stream through a task in order,
    so memory holds one conversation's initials but never its texts.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        conversation = digest = None
        for batch in batches:
            for row in batch.to_pylist():
                if conversation is None or conversation["conv_id"] != row["conv_id"]:
                    if conversation is not None:
                        done.append(closed(conversation, digest))
                    conversation = {"conv_id": row["conv_id"], "audit": [], "kept": 0, "initial": None, "turn": None, **dict.fromkeys(names, 0)}
                    digest = hashlib.sha256()
                add(conversation, digest, row)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if conversation is not None:
            yield pa.RecordBatch.from_pylist([closed(conversation, digest)], schema)

    def add(c: dict, digest, row: dict) -> None:
        edit, times, fault = row["edit"], row["times"], row["fault"]
        c["audit"].append(edit * times)
        c["cost"] += {"D": DELETE * times, "I": INSERT, "R": REROLE, "K": 0}[edit]
        if edit != "D":
            c["cost"] += TRUNCATED if fault == "truncated" else 0
            digest.update(f"{chr(10) if c['kept'] else ''}{row['role']}:{row['text']}".encode())
            c["kept"] += 1
        if edit == "I":
            return
        if fault:
            c[fault] += times
        initial, turn = row["found_role"][:1], row["turn"]
        c["illegal"] += times - 1 + (c["initial"] is not None and c["initial"] + initial not in ("su", "ua", "au"))
        c["initial"] = initial
        if turn is not None:
            c["gaps"] += max(0, turn - c["turn"] - 1) if c["turn"] is not None else 0
            c["turn"] = turn

    def closed(c: dict, digest) -> dict:
        return {"conv_id": c["conv_id"], **{n: c[n] for n in names}, "audit": "".join(c["audit"]), "repaired_sha256": digest.hexdigest()}

    key = edits.schema["conv_id"].dataType
    fields = f"conv_id {key.simpleString()}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"
    schema = to_arrow_schema(StructType.fromDDL(fields))
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "at", "step")
    return ordered.mapInArrow(summarise, fields)
