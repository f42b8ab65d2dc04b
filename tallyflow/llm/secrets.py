"""Secret scanning with corpus-wide ownership frequency.

Patterns find candidates; the corpus tells what they are worth.  An example key from a
manual is copied into many repositories by many owners, while a live credential stays with
its owner.  So candidates are hashed and counted by distinct repositories and owners.
So does one that a single owner repeats through many repositories, such as a manual's.
The counts also decide about values without a telling name or prefix: long mixed strings
count as secrets only where they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.spans import SPAN, described, find_spans, in_order, no_spans, overlap
from tallyflow.llm.tables import read_documents, stored, whole_text

KINDS = ("assign", "access", "hex", "mixed")
ASSIGN = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Candidates without a name or prefix: long strings of letters in both cases and digits.
MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+"
LEAST_VALUE = 12
# Held by more owners than this, or by more repositories even of one owner, a value is a copied example.
LIVE_OWNERS = 1
LIVE_REPOSITORIES = 10


def named_secrets(text: Column) -> Column:
    """Spans of assignments, access keys and hexadecimal strings, by start."""
    value = lambda s: F.regexp_extract(s["value"], ASSIGN, 1)
    assigned = F.filter(find_spans(text, "assign", ASSIGN, F.regexp(text, F.lit("[:=]"))), lambda s: F.length(value(s)) >= LEAST_VALUE)
    access = find_spans(text, "access", ACCESS, F.contains(text, F.lit("AKIA")))
    return in_order(F.concat(assigned, access, find_spans(text, "hex", HEX)), KINDS)


def mixed_strings(text: Column, named: Column) -> Column:
    """Spans of long mixed strings that no named secret overlaps."""
    every = lambda s: F.rlike(s["value"], F.lit("[0-9]")) & F.rlike(s["value"], F.lit("[a-z]")) & F.rlike(s["value"], F.lit("[A-Z]"))
    return F.filter(find_spans(text, "mixed", MIXED), lambda s: every(s) & ~F.exists(named, lambda n: overlap(s, n)))


def secret_key(span: Column) -> Column:
    """A hash of the secret itself, so that an assignment and a bare copy of its value agree."""
    return F.xxhash64(F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 1)).otherwise(span["value"]))


def ownership(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """``secret``, ``n_repositories`` and ``n_owners`` of each candidate hash.

    Counted in steps that each combine before they shuffle, so a value in a third of all
    repositories is no single task.  Null owners and repositories count as one each.
    """
    held = found.select(
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.explode(F.transform("candidates", secret_key)).alias("secret"),
    )
    by_repository = held.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("held"))
    by_owner = by_repository.groupBy("secret", "owner").agg(F.sum("held").alias("n"))
    return by_owner.groupBy("secret").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))


def scan_secrets(files: DataFrame, repository: str, owner: str, text: str = "text") -> DataFrame:
    """``files`` without ``text`` and with ``named``, ``secrets``, ``live`` and ``held``, arrays by start.

    ``named`` has the spans that the patterns find.  ``live`` are candidates that one owner
    alone holds, in at most ``LIVE_REPOSITORIES`` repositories; ``secrets`` adds the mixed
    strings among them to ``named``.  ``held`` gives ``n_repositories`` and ``n_owners`` of every
    candidate.  A null text has no spans.  Repeated rows keep their own results and count as
    one repository.  Other columns named like the added ones are replaced.
    """
    others = [c for c in files.columns if c not in (text, "named", "secrets", "live", "held")]
    kept = F.struct(F.col(repository).alias("repository"), F.col(owner).alias("owner"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    needed = files.select(kept.alias("file"), named_secrets(whole_text(text)).alias("named"), whole_text(text).alias("text"))
    found = needed.select("file", "named", F.concat("named", mixed_strings(F.col("text"), F.col("named"))).alias("candidates"))
    # Numbered before it is stored, so that every later reading sees the same numbers.
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    counts = ownership(found.select("file.repository", "file.owner", "candidates"), "repository", "owner")
    place = F.struct(F.col("span.start").alias("start"), F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("span.kind")).alias("kind"))
    judged = (
        found.select("row", F.explode("candidates").alias("span"))
        .withColumn("secret", secret_key(F.col("span")))
        .join(counts, "secret")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "span", "n_repositories", "n_owners"))).alias("held"))
    )
    alone = lambda h: (h["n_owners"] <= LIVE_OWNERS) & (h["n_repositories"] <= LIVE_REPOSITORIES)
    spans = lambda held: F.coalesce(F.transform(held, lambda h: h["span"]), no_spans())
    live = spans(F.filter("held", alone))
    return found.join(judged, "row", "left").select(
        *[F.col("file")[f"c{i}"].alias(c) for i, c in enumerate(others)],
        "named",
        spans(F.filter("held", lambda h: (h["span"]["kind"] != "mixed") | alone(h))).alias("secrets"),
        live.alias("live"),
        F.coalesce(
            F.transform("held", lambda h: F.struct(h["span"].alias("span"), h["n_repositories"].alias("n_repositories"), h["n_owners"].alias("n_owners"))),
            F.array().cast(f"array<struct<span:{SPAN},n_repositories:bigint,n_owners:bigint>>"),
        ).alias("held"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document; a document is a repository, and its source the owner."""
    found = scan_secrets(read_documents(spark, data_dir).select("doc_id", "source", "text"), "doc_id", "source")
    count = lambda kind: F.size(F.filter("named", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS[:3]],
        F.sha2(described(F.col("named")), 256).alias("base_sha256"),
        described(F.col("secrets")).alias("spans"),
        described(F.col("live")).alias("live_spans"),
        F.transform("held", lambda h: h["n_repositories"]).alias("n_repositories"),
        F.transform("held", lambda h: h["n_owners"]).alias("n_owners"),
    )
