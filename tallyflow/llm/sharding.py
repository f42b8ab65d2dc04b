"""Reproducible shuffling of a table into shards by a keyed permutation of its row numbers.

Every row gets a number from 0 to n - 1 that depends on the data alone.  A Feistel network
over that range permutes the numbers, so a row's place after the shuffle is a formula of
its number: ``place % shards`` is its shard and ``place // shards`` its slot there.  Shards
differ by one row at most, and no row is moved to find out where it belongs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.tables import read_documents

# Rows are numbered in this many groups by a hash of their key; the group table is that small.
NUMBER_GROUPS = 16_384
FEISTEL_ROUNDS = 6
# Cycle walks beyond this fail; a walk leaves the range with a chance below 1 / sqrt(n) at each step.
LONGEST_WALK = 64


def numbered(rows: DataFrame, key: str, ties: list[str]) -> DataFrame:
    """Add ``row_number`` from 0 and ``row_count``, whatever the partitioning.

    Rows are ordered by a hash group of ``key``, then ``key``, then ``ties``; rows equal in
    all of these are interchangeable.  A null key is a value like any other.
    """
    group = F.pmod(F.xxhash64(key), F.lit(NUMBER_GROUPS))
    earlier = Window.orderBy("number_group").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("number_group").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    groups = (
        rows.groupBy(group.alias("number_group"))
        .agg(F.count("*").alias("n"))
        .select(
            "number_group",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("group_start"),
            F.sum("n").over(everything).alias("row_count"),
        )
    )
    within = Window.partitionBy("number_group").orderBy(key, *ties)
    return (
        rows.withColumn("number_group", group)
        .withColumn("row_number", F.row_number().over(within) - 1)
        .join(F.broadcast(groups), "number_group")
        .withColumn("row_number", F.col("row_number") + F.col("group_start"))
        .drop("number_group", "group_start")
    )


def permuted(number: Column, count: Column, seed: int) -> Column:
    """Where a number below ``count`` goes under the permutation that ``seed`` selects.

    The network works on pairs (number % side, number // side), whose range is at most one
    row of pairs larger than ``count``.  A result outside goes through the network again
    until it falls inside, which keeps the mapping one to one.
    """
    side = F.ceil(F.sqrt(count.cast("double")))
    other = F.ceil(count / side)

    def network(at: Column) -> Column:
        halves = F.struct((at % side).alias("low"), F.floor(at / side).alias("high"))

        def turn(pair: Column, i: Column) -> Column:
            low = F.pmod(pair["low"] + F.pmod(F.xxhash64(pair["high"], i, F.lit(seed)), side), side)
            high = F.pmod(pair["high"] + F.pmod(F.xxhash64(low, -i, F.lit(seed)), other), other)
            return F.struct(low.alias("low"), high.alias("high"))

        rounds = F.array(*[F.lit(i) for i in range(1, FEISTEL_ROUNDS // 2 + 1)])
        return F.aggregate(rounds, halves, turn, lambda pair: pair["high"] * side + pair["low"])

    steps = F.array(*[F.lit(i) for i in range(LONGEST_WALK)])
    walked = F.aggregate(steps, network(number), lambda at, _: F.when(at < count, at).otherwise(network(at)))
    return F.when(walked < count, walked).otherwise(F.raise_error(F.lit("cycle walk too long")).cast("long"))


def assign_shards(rows: DataFrame, key: str, shards: int, ties: list[str] | None = None, seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    The result depends on the rows, ``shards`` and ``seed`` only.  With fewer rows than
    shards the last shards stay empty; an empty table stays empty.  Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced; all others stay.
    """
    others = [c for c in rows.columns if c not in ("shard", "slot")]
    order = [F.col(c).alias(f"order{i}") for i, c in enumerate([key, *(ties or [])])]
    packed = rows.select(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("row"), *order)
    places = numbered(packed, "order0", [f"order{i}" for i in range(1, len(order))])
    places = places.withColumn("place", permuted(F.col("row_number"), F.col("row_count"), seed))
    return places.select(
        *[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(others)],
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with its size and checksum.

    The row counts of the shards differ by one at most (``law`` is ``rows``), so a further
    shard moves rows between all shards and ``grown_shard`` stays null.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = read_documents(spark, data_dir).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    )
    return assign_shards(rows, "doc_id", shards, ["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
