"""Near-duplicate classes of documents by DartMinHash signatures and banding.

A document is a weighted set: its shingles of five words, each weighing as often as it
occurs.  Darts fall on every unit of weight at hashed heights, the same ones in every
document that holds that unit.  Each dart belongs to one of the signature's coordinates,
and a coordinate keeps its lowest dart.  Two signatures then agree in a coordinate with
the probability of their weighted Jaccard similarity, and a text costs time for its
length plus the signature's, not for their product.

Texts whose signatures agree in a whole band meet in a bucket, and all that meet are
compared: by their sketches, and word by word where those leave doubt.  Where that makes too
many pairs, all are first compared with one text, the bucket's hub.  This links the many
copies of one text, and linked texts need no comparison.  Crowds that stay unlike, such as
pages of one template, are then compared only where they share one of their rarest shingles,
as all similar texts do.
Classes are the connected components of the similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.chunks import GROUP_BYTES, LOW_BYTES, ragged_index, returns_memory, text_buffers, text_groups
from tallyflow.llm.tables import likely_among, no_finer_than, read_documents, stored, whole_text

SHINGLE_WORDS = 5
BANDS, ROWS = 30, 8
COORDINATES = BANDS * ROWS
# Darts thrown at a text: enough for nearly every coordinate; the rare text left with an empty one is thrown at again.
DARTS = COORDINATES * (np.log(COORDINATES) + 2.3)
SIMILAR = 0.8
# Estimates closer to SIMILAR than this, about four standard errors, are settled on the texts.
DOUBT = 0.1
NO_DART = np.uint64(0xFFFFFFFFFFFFFFFF)
# Buckets with more open pairs than this for each member are thinned by hubs first.
PAIRS_PER_MEMBER = 4
# Counters for the frequencies of shingles.
CELLS = 1 << 20
# The rows of one text's copies are dealt to this many join keys.
COPY_PARTS = 1024


def mix(h: np.ndarray) -> np.ndarray:
    """Well-mixed 64 bits of each number."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the bounds of each text in them.

    Words lie between ASCII white space; ASCII letters count in lower case.
    """
    lower = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint8)
    inside = lower > 0x20
    previous = np.concatenate([[False], inside[:-1]])
    previous[at[:-1][at[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~previous)
    follows = np.concatenate([inside[1:], [False]])
    last = at[1:] - 1
    follows[last[last >= 0]] = False
    sizes = np.flatnonzero(inside & ~follows) + 1 - starts
    padded = np.concatenate([lower, np.zeros(16, np.uint8)])
    words = np.ndarray((len(lower) + 9,), dtype="<u8", buffer=padded, strides=(1,))
    h = mix(sizes.astype(np.uint64))
    open_words = np.arange(len(starts))
    step = 0
    while len(open_words):
        left = sizes[open_words] - step
        h[open_words] = mix(h[open_words] ^ (words[starts[open_words] + step] & LOW_BYTES[np.minimum(left, 8)]))
        open_words = open_words[left > 8]
        step += 8
    return h, np.searchsorted(starts, at)


def weight_units(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each unit of weight, and the text it belongs to.

    The third occurrence of a shingle in a text is its third unit.  A text of one to four
    words is one shingle; a text without words has none.
    """
    words, bounds = word_hashes(data, at)
    n_words = np.diff(bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    first = ragged_index(bounds[:-1], n_shingles)
    text = np.repeat(np.arange(len(n_words)), n_shingles)
    end = bounds[1:][text]
    shingle = np.zeros(len(first), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        word = words[np.minimum(first + k, end - 1)] if len(words) else shingle
        shingle = mix(shingle + np.where(first + k < end, word, np.uint64(k)))
    order = np.argsort(mix(shingle ^ mix(text.astype(np.uint64) + np.uint64(1))))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(shingle), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    occurrence = np.arange(len(shingle)) - begins[np.cumsum(new) - 1] if len(begins) else np.zeros(0, np.int64)
    return mix(shingle + mix(occurrence.astype(np.uint64))), text


def dart_signatures(unit: np.ndarray, text: np.ndarray, n_texts: int, darts: float = DARTS) -> np.ndarray:
    """The lowest dart of every coordinate, as (n_texts, COORDINATES) numbers.

    Darts on one unit of weight follow each other at exponential distances, drawn from the
    unit's hash; those below a text's height limit count.  Texts without units keep NO_DART.
    """
    weight = np.bincount(text, minlength=n_texts)
    limit = darts / np.maximum(weight, 1)
    lowest = np.full(n_texts * COORDINATES, NO_DART, dtype=np.uint64)
    state, owner, height, throw = unit, text, np.zeros(len(unit)), 0
    while len(state):
        throw += 1
        dart = mix(state + np.uint64(throw * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        height = height - np.log(((dart >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53)
        below = height < limit[owner]
        state, owner, height, dart = state[below], owner[below], height[below], mix(dart[below])
        place = owner * COORDINATES + ((dart >> np.uint64(32)) % np.uint64(COORDINATES)).astype(np.int64)
        packed = height.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart & np.uint64(0xFFFFFFFF)
        np.minimum.at(lowest, place, packed)
    lowest = lowest.reshape(n_texts, COORDINATES)
    missing = np.flatnonzero((lowest == NO_DART).any(axis=1) & (weight > 0))
    if len(missing):
        number = np.full(n_texts, -1)
        number[missing] = np.arange(len(missing))
        again = number[text] >= 0
        lowest[missing] = dart_signatures(unit[again], number[text[again]], len(missing), 2 * darts)
    return lowest


def signatures(text: Column) -> Column:
    """STRUCT<node LONG, sketch BINARY> of a string column.

    ``node`` names the whole signature, which copies share; ``sketch`` holds a byte of each
    coordinate, for bucket keys and estimates of similarity.
    """

    @returns_memory
    def sign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            node, sketch = [np.zeros(0, np.int64)], []
            for first, end, data, at in text_groups(column):
                low = dart_signatures(*weight_units(data, at), end - first)
                values = mix(low + np.arange(COORDINATES, dtype=np.uint64))
                node.append(mix(np.add.reduce(values, axis=1)).view(np.int64))
                sketch += [row.tobytes() for row in (values >> np.uint64(56)).astype(np.uint8)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(node)), pa.array(sketch, pa.binary())], names=["node", "sketch"])

    return F.arrow_udf(sign, "struct<node:long,sketch:binary>")(text)


def band_keys(sketch: Column) -> Column:
    """The bucket keys of a sketch: a hash of each band's bytes."""
    return F.array(*[F.xxhash64(F.lit(band), F.substring(sketch, band * ROWS + 1, ROWS)) for band in range(BANDS)])


def sketch_similarity(a: Column, b: Column) -> Column:
    """Estimated weighted Jaccard similarity of two sketches."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(-1, COORDINATES) for v in (a, b))
        return pa.array(((x == y).mean(axis=1) - 1 / 256) / (1 - 1 / 256))

    return _arrow_pair_udf(compare)(a, b)


def text_similarity(a: Column, b: Column) -> Column:
    """Exact weighted Jaccard similarity of two texts; 1 where neither has words."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        sides = [text_buffers(column) for column in (a, b)]
        ends = sides[0][1] + sides[1][1]
        out, first = [np.zeros(0)], 0
        while first < len(a):
            end = max(first + 1, int(np.searchsorted(ends, ends[first] + GROUP_BYTES, side="right")) - 1)
            units = [weight_units(data[at[first] : at[end]], at[first : end + 1] - at[first]) for data, at in sides]
            unit, pair = (np.concatenate(parts) for parts in zip(*units))
            order = np.lexsort((unit, pair))
            unit, pair = unit[order], pair[order]
            # No unit is in one text twice.
            shared = pair[1:][(unit[1:] == unit[:-1]) & (pair[1:] == pair[:-1])]
            common = np.bincount(shared, minlength=end - first)
            total = np.bincount(pair, minlength=end - first) - common
            out.append(np.where(total > 0, common / np.maximum(total, 1), 1.0))
            first = end
        return pa.array(np.concatenate(out), pa.float64())

    return _arrow_pair_udf(compare)(a, b)


def _arrow_pair_udf(compare):
    compare.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(compare, "double")


def rare_shingle_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (``node``, ``hub``) of ``texts`` (``node``, ``text``, ``label``), among them all similar ones of different labels.

    Two similar texts have so many units in common that they also share one of their rarest:
    of the shorter text's share 1 - 2 * SIMILAR / (1 + SIMILAR), and of the longer one's
    1 - SIMILAR.  With all units in one order, rare ones first, nothing before the first shared
    unit is in both texts, so what follows it bounds what they share; pages that only have a
    common passage in common fail that bound.  Frequencies are
    counted in CELLS hashed cells: a collision makes a unit look more frequent, which costs
    time but no pair.
    """

    @returns_memory
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for first, end, data, at in text_groups(batch.column(0)):
                counts += np.bincount((weight_units(data, at)[0] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])

    total = texts.select("text").mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(CELLS, np.int64)
    frequency[total["cell"].to_numpy()] = total["n"].to_numpy()

    @returns_memory
    def rarest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sizes, shared, leading, left, weights = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, end, data, at in text_groups(column):
                unit, text = weight_units(data, at)
                often = frequency[(unit % np.uint64(CELLS)).astype(np.int64)]
                order = np.lexsort((unit, often, text))
                unit, text, often = unit[order], text[order], often[order]
                weight = np.bincount(text, minlength=end - first)
                rank, size = np.arange(len(text)) - (np.cumsum(weight) - weight)[text], weight[text]
                # Units seen once are in no other text.
                kept = (rank <= size - np.ceil(SIMILAR * size - 1e-6)) & (often > 1)
                sizes.append(np.bincount(text[kept], minlength=end - first))
                shared.append(unit[kept].view(np.int64))
                leading.append((rank <= size - np.ceil(2 * SIMILAR / (1 + SIMILAR) * size - 1e-6))[kept])
                left.append((size - rank)[kept])
                weights.append(size[kept])
            rows = [pa.array(np.concatenate(column)) for column in (shared, leading, left, weights)]
            offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(rows, names=["unit", "leading", "left", "size"]))

    rare = F.arrow_udf(rarest, "array<struct<unit:long,leading:boolean,left:long,size:long>>")("text")
    units = stored(texts.select("node", "label", F.explode(rare).alias("u")).select("node", "label", "u.*"), "rare-shingles")
    shorter = units.where("leading").select("unit", *[F.col(c).alias(f"hub_{c}") for c in ("node", "label", "left", "size")])
    ordered = F.struct("hub_size", "hub_node") < F.struct("size", "node")
    enough = (1 + SIMILAR) * F.least("left", "hub_left") >= SIMILAR * (F.col("size") + F.col("hub_size")) - 1e-6
    return units.join(shorter, "unit").where(ordered & enough & (F.col("label") != F.col("hub_label"))).select("node", F.col("hub_node").alias("hub"))


def similar_pairs(nodes: DataFrame, docs: DataFrame) -> list[DataFrame]:
    """Pairs (``node``, ``hub``) of similar texts, as stored tables.

    ``nodes`` has a row for each distinct signature, with the ``doc_id`` of a text that has it.
    Of all texts that share a bucket, every two are compared or linked through other pairs.
    """
    met = nodes.select("node", F.explode(band_keys(F.col("sketch"))).alias("bucket"))
    crowds = met.groupBy("bucket").agg(F.count("*").alias("crowd"), F.count("*").alias("linked"))
    crowds = stored(no_finer_than(crowds.where("crowd > 1"), nodes), "buckets")
    met = likely_among(met, "bucket", crowds).join(crowds, "bucket")
    met = stored(met.select("bucket", "node", F.col("node").alias("label")), "bucket-members")
    # Most texts share no bucket: only those that do, and their sketches, are moved from here on.
    candidates = stored(likely_among(nodes, "node", met).join(met.select("node").distinct(), "node"), "candidates")
    texts = likely_among(docs.select("doc_id", whole_text().alias("text")), "doc_id", candidates)
    # A merge join moves each text once, whatever the number of candidates.
    texts = texts.join(candidates.select("node", "doc_id").hint("merge"), "doc_id")
    texts = stored(no_finer_than(texts, nodes), "candidate-texts")
    texts = texts.select("node", "text")
    sketches = candidates.select("node", "sketch")

    def side(table: DataFrame, name: str, value: str) -> DataFrame:
        return table.select(F.col("node").alias(name), F.col(value).alias(f"{name}_{value}"))

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(no_finer_than(pairs.distinct(), nodes), "pairs")
        estimated = stored(
            pairs.join(side(sketches, "node", "sketch"), "node")
            .join(side(sketches, "hub", "sketch"), "hub")
            .select("node", "hub", sketch_similarity(F.col("node_sketch"), F.col("hub_sketch")).alias("estimate"))
            .where(F.col("estimate") > SIMILAR - DOUBT),
            "estimates",
        )
        doubtful = estimated.where(F.col("estimate") < SIMILAR + DOUBT)
        settled = (
            doubtful.join(likely_among(side(texts, "node", "text"), "node", doubtful), "node")
            .join(likely_among(side(texts, "hub", "text"), "hub", doubtful), "hub")
            .select("node", "hub", text_similarity(F.col("node_text"), F.col("hub_text")).alias("similarity"))
            .where(F.col("similarity") >= SIMILAR)
            .select("node", "hub")
        )
        return stored(estimated.where(F.col("estimate") >= SIMILAR + DOUBT).select("node", "hub").union(settled), "similar")

    def among_crowds(members: DataFrame) -> DataFrame:
        crowded = stored(no_finer_than(members.select("node", "label").distinct(), nodes), "crowded")
        return similar(rare_shingle_pairs(likely_among(texts, "node", crowded).join(crowded, "node")))

    found: list[DataFrame] = []
    before = float("inf")
    while True:
        open_pairs, members = crowds.agg(F.sum((F.col("crowd") * F.col("crowd") - F.col("linked")) / 2), F.sum("crowd")).first()
        if not open_pairs:
            return found
        met = met.join(crowds.select("bucket", "crowd"), "bucket")
        if open_pairs <= PAIRS_PER_MEMBER * members:
            others = met.select("bucket", F.col("node").alias("hub"), F.col("label").alias("hub_label"))
            pairs = met.join(others, "bucket").where("node < hub and label != hub_label")
            return [*found, similar(pairs.select("node", "hub"))]
        if open_pairs > before / 2:
            return [*found, among_crowds(met)]
        before = open_pairs
        company = met.groupBy("node").agg(F.sum("crowd").alias("company"))
        hubs = met.join(company, "node").groupBy("bucket").agg(F.max(F.struct("company", "node", "label")).alias("top"))
        hubs = hubs.select("bucket", F.col("top.node").alias("hub"), F.col("top.label").alias("hub_label"))
        hubs = stored(no_finer_than(hubs, nodes), "hubs")
        asked = met.join(hubs, "bucket").where("node != hub")
        links = similar(asked.where("label != hub_label").select("node", "hub"))
        if links.isEmpty():
            return [*found, among_crowds(met)]
        found.append(links)
        labels = components(reduce(DataFrame.union, found))
        met = asked.select("bucket", "node").join(labels, "node", "left")
        met = met.select("bucket", "node", F.coalesce("label", "node").alias("label"))
        met = stored(no_finer_than(met, nodes), "bucket-members")
        classes = met.groupBy("bucket", "label").agg(F.count("*").alias("n"))
        crowds = classes.groupBy("bucket").agg(F.sum("n").alias("crowd"), F.sum(F.col("n") * F.col("n")).alias("linked"), F.count("*").alias("classes"))
        crowds = stored(no_finer_than(crowds.where("classes > 1").select("bucket", "crowd", "linked"), nodes), "buckets")


def components(links: DataFrame) -> DataFrame:
    """The connected component of each node of ``links`` (``node``, ``hub``), named by one of its nodes.

    Nodes are ranked by their number of links, so that a hub and all its copies agree at once.
    Each round takes the highest ranked label among a node's neighbours, then that label's own
    label, so the number of rounds grows with the logarithm of the longest path.
    """
    edges = links.union(links.select("hub", "node")).distinct().toDF("node", "other")
    edges = stored(no_finer_than(edges, links), "links")
    ranks = edges.groupBy("node").agg(F.struct((-F.count("*")).alias("rank"), F.col("node").alias("id")).alias("label"))
    labels, total = stored(no_finer_than(ranks, edges), "labels"), None
    while True:
        near = edges.join(labels.toDF("other", "label"), "other").select("node", "label").union(labels)
        near = near.groupBy("node").agg(F.min("label").alias("label"))
        jump = labels.select(F.col("node").alias("id"), F.col("label").alias("next"))
        near = near.withColumn("id", F.col("label.id")).join(jump, "id").select("node", F.least("label", "next").alias("label"))
        labels = stored(no_finer_than(near, edges), "labels")
        # Labels only ever fall, first by rank: equal sums mean that none did.
        seen = labels.agg(F.sum("label.rank"), F.sum(F.col("label.id").cast("decimal(38,0)"))).first()
        if seen == total:
            return labels.select("node", F.col("label.id").alias("label"))
        total = seen


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents of one class are copies or near copies of each other, directly or through
    others; ``class_id`` is the smallest id among them.  Null counts as an empty text, and
    texts without words form one class.  A row without an id has the class of its copies.
    """
    rows = docs.select("doc_id", signatures(whole_text()).alias("s"))
    signed = stored(rows.select("doc_id", "s.*"), "signatures")
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    nodes = stored(no_finer_than(nodes, signed), "nodes")
    found = similar_pairs(nodes, docs)
    named = nodes.select("node", "doc_id")
    if found:
        member = components(reduce(DataFrame.union, found))
        first = member.join(named, "node").groupBy("label").agg(F.min("doc_id").alias("first_id"))
        joined = member.join(first, "label").select("node", "first_id")
        named = named.join(joined, "node", "left").select("node", F.coalesce("first_id", "doc_id").alias("doc_id"))
    members = signed.select("doc_id", "node", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part"))
    parts = members.select("node", "part").distinct().join(named.toDF("node", "class_id"), "node")
    return members.join(parts, ["node", "part"]).select("doc_id", "class_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    classes = near_duplicate_classes(docs.select("doc_id", "text"))
    others = classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id").distinct()
    others = stored(no_finer_than(others, classes), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, data_dir))
