"""Corpus operators against plain models, on small rows that include nulls, empty and very long texts.

All personal data, keys and corrupted texts below are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.llm import bpe, chunks, line_dedup, near_dedup, packing, pii, quality, secrets, sharding, tables, token_files, topk
from tallyflow.llm.perfect_hash import PerfectHash
from tallyflow.llm.tables import scratch_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PROSE = " ".join(f"word{i % 97}x{i % 31}" for i in range(400))
TEXTS = [None, "", " ", "\n\n", "The cat sat.", "The cat sat.", PROSE, PROSE + " tail", "x" * 3000, "é ü  \n b  c", "日本語 テスト", "a\x00b 12,5"]
SCHEMA = "doc_id long, text string, source string, quality string, n_lines_dropped int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 4 == 0 else f"s{i % 2}", "own", 7) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoded(encoder, texts):
    out = []
    for first, end, data, at in chunks.text_groups(pa.array(texts)):
        ids, bounds = encoder.encode(data, at)
        out += [ids[bounds[i] : bounds[i + 1]].tolist() for i in range(end - first)]
    return out


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("aB's.,<|1 \n\t  \x1c\x85éßΣ́日"), max_size=30), min_size=1, max_size=5))
def test_chunks_encode_as_whole_texts(name, texts):
    with open(os.path.join(TOKENIZERS, name), encoding="utf-8") as f:
        tokenizer_json = f.read()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    assert encoded(chunks.library_encoder(tokenizer_json), texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_byte_pair_round_trip(docs, ranks):
    model = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    for r in docs.select("text", bpe.encode_text(F.col("text"), ranks).alias("ids")).collect():
        assert r.ids == model.encode_ordinary(r.text or "")
    for r in docs.select("text", bpe.round_trip(F.col("text"), ranks)["decoded"].alias("back")).collect():
        assert bytes(r.back).decode() == (r.text or "")


def test_perfect_hash_is_minimal():
    keys = np.array([-5, 0, 7, 2**40, *range(100, 2000, 3)])
    assert sorted(PerfectHash.build(keys).number(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).number(keys).max() == -1


def test_token_files_give_back_every_document(spark, docs):
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    rows = docs.union(docs.where("doc_id = 4"))
    manifest = token_files.write_token_files(rows, scratch_path(spark, "test-tokens"), tokenizer_json, 2, 3)
    start = 0
    got = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted([*range(len(TEXTS)), 4])
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids == [*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        start += len(ids)
    row = manifest.first()
    shard = token_files.TokenShard(row.file, row.width)
    assert shard.get(row.first_key) is not None and shard.get(10**9) is None


def test_packing_fills_sequences_without_gaps(docs):
    got = packing.pack_texts(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), capacity=256).collect()
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert {r.doc_id for r in got} == set(range(len(TEXTS)))
    assert packing.pack_texts(docs.limit(0), os.path.join(TOKENIZERS, "byte_bpe_50k.json")).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60)))
def test_plan_places_every_piece_once(histogram):
    runs, filled = packing.plan_runs(histogram, 40), defaultdict(list)
    for length, count in histogram.items():
        own = [r for r in runs if r[0] == length]
        for rank in range(count):
            _, first_rank, each, sequence, offset = [r for r in own if r[1] <= rank][-1]
            filled[sequence + (rank - first_rank) // each].append((offset + (rank - first_rank) % each * length, length))
    for pieces in filled.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *[n for _, n in sorted(pieces)]])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 40


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(random.integers(-2, 3, (150, 6)) / 8)]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (5, rows[5][1]), (903, [0.5])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(vectors.where("id % 20 = 0"), vectors, 7).collect()}
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    expected = {}
    for q in range(0, 150, 20):
        scores = sorted((-int(s), i) for i, s in enumerate(x @ x[q]) if i != q)
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:7])}
    assert got == expected


def test_shards_are_even_and_reproducible(docs):
    place = lambda rows: {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(rows, "doc_id", 5).collect()}
    got = place(docs)
    sizes = Counter(shard for shard, _ in got.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(got.values()) == sorted((s, i) for s, n in sizes.items() for i in range(n))
    assert place(docs.repartition(7)) == got and place(docs.limit(0)) == {}


def test_boilerplate_goes_only_where_it_is_frequent(spark):
    rows = [(i, f"Menu\nStory {i} is long enough to stay.\n", "a") for i in range(8)]
    rows += [(100 + i, "Menu\nMore text of its own." if i == 0 else f"Page {i}", "b") for i in range(8)] + [(200, None, None)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), ratio=0.5).collect()}
    assert got[3].text == "Story 3 is long enough to stay.\n" and got[3].n_lines_dropped == 1
    assert got[100].text.startswith("Menu") and got[200].text is None and len(got) == len(rows)


def test_boilerplate_goes_from_short_pages_and_copies_stay(spark):
    menu = "A long menu that stands on every page of the site"
    texts = [f"{menu}\nStory {i}" for i in range(12)] + [f"{menu}\nCopied story"] * 9
    rows = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(rows, ratio=0.3).collect()}
    assert got == {i: t.split("\n")[1] for i, t in enumerate(texts)}


def test_near_duplicates_form_classes(spark):
    words = [f"w{i}" for i in range(300)]
    near = words[:150] + ["changed"] + words[151:]
    other = words[:100] + [f"v{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(near), " ".join(words), " ".join(other), None, "", "short text", "Short  text"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(rows).collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6}
    assert sorted(r.doc_id for r in near_dedup.without_near_duplicates(rows).collect()) == [0, 3, 4, 6]


def test_many_copies_share_a_class_with_their_near_copy(spark):
    copied = " ".join(f"w{i}" for i in range(200))
    texts = [copied + " end", *[copied] * 400, "a text of its own"]
    rows = spark.createDataFrame([*enumerate(texts), (None, copied)], "doc_id long, text string")
    got = near_dedup.near_duplicate_classes(rows).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: r.class_id for r in got} == {**dict.fromkeys(range(401), 0), 401: 401, None: 0}


def test_near_copies_are_found_among_pages_of_one_template(spark):
    template = [f"t{i}" for i in range(340)]
    pages = [template + [f"p{i}x{k}" for k in range(60)] for i in range(300)]
    # A near copy of a page that is no hub of the buckets they share.
    pages.append(pages[209][:-35] + [f"new{k}" for k in range(35)])
    rows = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(rows).collect()}
    assert got == {i: i for i in range(300)} | {300: 209}


def test_near_copies_are_found_without_moving_the_other_texts(spark, monkeypatch, capsys):
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(2000)]
    rows = spark.createDataFrame([*enumerate(texts), (2000, texts[7] + " end")], "doc_id long, text string")
    moved = {}

    def counted(df, name):
        df.collect()
        capsys.readouterr()
        df.explain("formatted")
        final = capsys.readouterr().out.split("== Initial Plan ==")[0]
        moved.setdefault(name, [int(float(n)) for n in re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", final)])
        return tables.stored(df, name)

    monkeypatch.setattr(near_dedup, "stored", counted)
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(rows).collect()}
    assert got == {i: i for i in range(2000)} | {2000: 7}
    assert moved["candidate-texts"]
    for name in ("bucket-members", "candidates", "candidate-texts"):
        assert max(moved[name], default=0) < 200, (name, moved[name])


def test_small_tables_of_near_copy_search_go_to_few_files(spark, monkeypatch):
    texts = [" ".join(f"w{i // 2}x{k}" for k in range(60)) + f" end{i}" for i in range(400)]
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, files = {k: spark.conf.get(k) for k in settings}, {}

    def counted(df, name):
        table = tables.stored(df, name)
        files[name] = max(files.get(name, 0), len(table.inputFiles()))
        return table

    monkeypatch.setattr(near_dedup, "stored", counted)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(rows).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {i: i // 2 * 2 for i in range(400)}
    assert {"nodes", "buckets", "candidate-texts", "links", "labels"} <= files.keys()
    assert max(files.values()) <= tables.TASKS_PER_CORE * spark.sparkContext.defaultParallelism, files


def test_exact_similarity_of_many_pairs(spark):
    words = [f"w{i}" for i in range(104)]
    pairs = [(" ".join(words), " ".join(words[:54])), ("", " "), ("", "a"), ("a a a a a a", "a a a a a a a")] * 300
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id long, a string, b string").coalesce(1)
    got = rows.select("id", near_dedup.text_similarity(F.col("a"), F.col("b")).alias("s")).collect()
    assert {r.id: r.s for r in got} == {i: [0.5, 1.0, 0.0, 2 / 3][i % 4] for i in range(1200)}


@pytest.mark.parametrize("keys", [[], [None], [3, 3, None, 64, 1999, -5]])
def test_no_row_with_a_key_is_lost(spark, keys):
    rows = spark.createDataFrame([*[(i, f"t{i}") for i in range(-10, 2000)], (3, "again"), (None, "none")], "id long, text string")
    wanted = spark.createDataFrame([(k,) for k in keys], "id long")
    got = tables.likely_among(rows, "id", wanted)
    found = Counter((r.id, r.text) for r in got.collect() if r.id in keys and r.id is not None)
    assert found == Counter((r.id, r.text) for r in rows.collect() if r.id in keys and r.id is not None)
    assert got.columns == rows.columns and got.count() <= len(keys) + 5


def test_quality_measures_equal_a_plain_count(docs):
    rows = docs.union(docs.sparkSession.createDataFrame([(50, "a b c d a b c\nx y\nx y\n" * 3, None, None, None)], SCHEMA))
    judged = quality.judge(rows)
    assert Counter(judged.columns) == Counter(rows.columns)
    for r in judged.collect():
        words, seen = re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), defaultdict(list)
        for i in range(len(words) - 2):
            seen[tuple(words[i : i + 3])].append(i)
        covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        assert (r.quality.n_words, r.quality.n_repeat_words) == (len(words), len(covered))


def test_secrets_of_one_owner_are_live(spark):
    shared, own = "token=" + "0a1b2c3d4e5f60718", "Password: 'qwertyuiopas'"
    rows = [(1, shared, "a"), (2, shared, "b"), (3, own + " secret=short", "a"), (4, None, "a"), (5, "Ab1" * 10, None)]
    got = {r.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "source").collect()}
    assert [s.kind for s in got[1].named] == ["assign", "hex"] and got[1].live == []
    assert [(s.kind, s.start, s.end) for s in got[3].live] == [("assign", 0, 23)]
    assert got[4].secrets == [] and [s.kind for s in got[5].secrets] == ["mixed"]


def test_personal_data_is_masked_by_kind(spark):
    text = "é mail a.b@c.example.org from 10.0.0.1 not 10.0.0.999, card 4111 1111 1111 1111 or +1 (555) 010-2345."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.redact(rows).collect()}
    assert got == {1: "é mail [EMAIL] from [IP] not 10.0.0.999, card [CARD] or [PHONE].", 2: None, 3: ""}


def test_unconfirmed_numbers_are_masked_however_many(spark):
    texts = [f"call +1 (555) 010-{i:04d} or mail user{i}@example.org" for i in range(20)]
    texts += [f"call (555) 010-{i:04d} or mail user{i} (at) example (dot) org" for i in range(200)]
    texts += [f"call on 2024-01-{i:02d} about 1234567{i}.5" for i in range(10, 28)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.redact(rows).collect()}
    assert {got[i] for i in range(220)} == {"call [PHONE] or mail [EMAIL]"}
    assert [got[i] for i in range(220, 238)] == texts[220:]


def test_prose_stays_and_loose_numbers_go_without_any_strict_match(spark):
    prose = ["thanks @john. See you there", "tickets 2 @ 5.50 each", "look [at] this. Now", "it took 1700000000000 ms", "built on 2024-01-02"]
    mails = [f"write to user{i}@example.org" for i in range(30)]
    texts = prose + mails + ["call (555) 010-0000 now", "mail jane @ example.org", "mail jane [at] example [dot] org"]
    rows = spark.createDataFrame([(t, "own", i) for i, t in enumerate(texts)], "text string, pii_spans string, doc_id long")
    got = pii.redact(rows)
    assert got.columns == rows.columns and {r.pii_spans for r in got.collect()} == {"own"}
    expected = prose + ["write to [EMAIL]"] * 30 + ["call [PHONE] now", "mail [EMAIL]", "mail [EMAIL]"]
    assert [r.text for r in got.orderBy("doc_id").collect()] == expected
    assert pii.redact(rows.select("text").limit(0)).count() == 0


def test_a_secret_copied_within_one_source_is_not_live(spark):
    manual, own = "token=0a1b2c3d4e5f60718", "token=99aa88bb77cc66dd5"  # made up
    rows = [(i, manual + f" page {i}", "docs") for i in range(12)] + [(50, own, "docs"), (51, "Zz9" * 10, "docs")]
    got = {r.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "source").collect()}
    assert got[3].live == [] and [s.kind for s in got[3].named] == ["assign", "hex"]
    assert {(h.n_repositories, h.n_owners) for h in got[3].held} == {(12, 1)}
    assert [s.kind for s in got[50].live] == ["assign", "hex"] and [s.kind for s in got[51].secrets] == ["mixed"]


CLASHES = ["quality", "n_lines_dropped", "site", "boilerplate", "hits", "row", "place", "group_start", "number_group", "row_number", "owned", "strict_spans", "pii_spans", "class_id", "node", "kept"]


def test_columns_of_the_caller_survive_whatever_their_names(spark):
    texts = [*TEXTS, " ".join(f"the word{i}" for i in range(60))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    rows = rows.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHES])
    results = [
        quality.good_documents(rows),
        line_dedup.drop_boilerplate(rows, count_as=None),
        near_dedup.without_near_duplicates(rows),
        pii.redact(rows),
        sharding.assign_shards(rows, "doc_id", 3).drop("shard", "slot"),
    ]
    for got in results:
        assert Counter(got.columns) == Counter(rows.columns)
        kept = got.select(*CLASHES).distinct().collect()
        assert [tuple(r) for r in kept] == [tuple(f"own {c}" for c in CLASHES)]
    found = secrets.scan_secrets(rows, "doc_id", "source").select("doc_id", "owned", "row").collect()
    assert len(found) == len(texts) and {(r.owned, r.row) for r in found} == {("own owned", "own row")}
