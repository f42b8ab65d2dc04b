"""Personal data in texts: strict patterns, and boosted trees over wider candidates.

Strict patterns with checks (number ranges, check digits, digit counts) find what is surely
personal data.  Generators with high recall propose further, overlapping spans: addresses
with a spelt-out @, numbers with odd separators or no country code.  Boosted trees score
each proposal by its format and by the words before it.  They learn from the corpus itself:
proposals that a strict span covers are positive, clear non-matches (failed check digits,
dates, plain numbers) are negative, and the rest are unlabelled and teach nothing.  A
proposal is selected when it scores like the confirmed ones of its kind: above a threshold
that nearly all confirmed spans of texts kept out of the fitting reach, or where the trees are sure.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.boosting import Combination, Tree, compiled, fit, recall_threshold
from tallyflow.llm.spans import described, find_spans, in_order, overlap, replaced
from tallyflow.llm.tables import read_documents, whole_text

KINDS = ("email", "ip", "card", "phone")
# The strict patterns.  Possessive quantifiers and look-behinds change no match; they keep long texts linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# The generators: an address with its @ or dots spelt out, and any group of 7 or more digits.  An @ has
# spaces on both sides or on none, and a dot on none, so that no address runs into a mention or the next sentence.
LOOSE_EMAIL = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20@\x20|\x20?[(\[]at[)\]]\x20?)"
    r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++"
)
LOOSE_NUMBER = r"(?<![A-Za-z0-9])[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"
# Words before a number or an address that name what follows.
CONTEXT = r"(?i)(?:mail|phone|tel|fax|call|mobile|card|visa|credit|ip|host|server|contact)[a-z]*[\x20:.=#-]*$"
CONTEXT_CHARS = 24
# Numbers that are no phone numbers: dates, lists of years, four dotted parts, and digits without separators or with a decimal point.
NO_PHONE = (
    r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}(?:\x20[0-9]+)?|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}"
    r"|(?:(?:19|20)[0-9]{2}[\x20/.-]*){2,}|[0-9]+(?:\.[0-9]+){3}|[0-9]+(?:\.[0-9]+)?)$"
)
# Addresses end in a name of letters; a capitalised one begins a sentence.
NO_EMAIL = r"(?:[.)\]\x20][A-Za-z0-9-]*[0-9-][A-Za-z0-9-]*|[.)\]\x20][A-Za-z]|\.[A-Z][a-z]+)$"
# Digits without separators that are too short for most cards: times in milliseconds, article numbers.
NO_CARD = r"^[0-9]{12,14}$"
# Made-up examples of every kind, which join the corpus for fitting.  A kind that the corpus never confirms gets
# its threshold from them.
EXAMPLES = (
    "write to jane.doe@example.org",
    "jane@example.com",
    "host 192.0.2.17",
    "from 198.51.100.23 on",
    "card 4111 1111 1111 1111",
    "paid with 5555-5555-5555-4444",
    "call +1 (555) 010-0000",
    "+1 (555) 010-0199",
    "phone +1 555-010-0142",
    "+1 555 010 0123 in the evening",
)
# The share of held-out confirmed spans that a threshold lets pass.
RECALL = 0.95
# No threshold lies above this score, at which a proposal is ten times as likely a confirmed span as a clear non-match.
SURE = math.log(10)


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the check-digit test."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def part(i: Column) -> Column:
        d = F.substr(digits, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + part(i))
    return (F.length(digits) > 0) & (total % 10 == 0)


def octets(value: Column) -> Column:
    """Whether all four parts are at most 255."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return F.rlike(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))


def digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def strict_spans(text: Column) -> Column:
    """What the strict patterns find, by kind, then start."""
    cards = F.filter(find_spans(text, "card", CARD), lambda s: luhn(s["value"]))
    phones = find_spans(text, "phone", PHONE, F.contains(text, F.lit("+")))
    return F.concat(
        find_spans(text, "email", EMAIL, F.contains(text, F.lit("@"))),
        F.filter(find_spans(text, "ip", IP), lambda s: octets(s["value"])),
        cards,
        F.filter(phones, lambda s: digit_count(s["value"]).between(8, 15)),
    )


def proposed_spans(text: Column) -> Column:
    """What the generators propose; a number may be proposed as several kinds."""
    numbers = find_spans(text, "number", LOOSE_NUMBER)

    def as_kind(kind: str, fits) -> Column:
        return F.transform(F.filter(numbers, lambda s: fits(s["value"])), lambda s: s.withField("kind", F.lit(kind)))

    return F.concat(
        find_spans(text, "email", LOOSE_EMAIL, F.contains(text, F.lit("@")) | F.rlike(text, F.lit(r"[(\[]at[)\]]"))),
        as_kind("ip", lambda v: F.regexp_count(v, F.lit(r"\.")) == 3),
        as_kind("card", lambda v: digit_count(v).between(12, 19)),
        as_kind("phone", lambda v: digit_count(v).between(7, 15)),
    )


def features(text: Column, span: Column) -> list[Column]:
    """Yes-or-no features of a proposal: its format, then its context."""
    value, n = span["value"], digit_count(span["value"])
    before = F.substr(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
    return [
        *[span["kind"] == kind for kind in KINDS[:3]],
        n.between(8, 12),
        n.between(16, 19),
        luhn(value),
        octets(value),
        F.rlike(value, F.lit(r"\([0-9]{2,4}\)")),
        F.rlike(value, F.lit(r"[0-9]{3}[\x20.-][0-9]{4}$")),
        F.rlike(value, F.lit(r"[.)\]]\x20?[A-Za-z]{2,6}$")),
        F.rlike(value, F.lit(r"[/.]|dot[)\]]")),
        F.rlike(before, F.lit(CONTEXT)),
    ]


N_FEATURES = 12


def non_match(text: Column, span: Column) -> Column:
    """Whether a proposal is clearly not of its kind.  Plain digits after a telling word may be a phone or card number."""
    value, kind = span["value"], span["kind"]
    told = features(text, span)[-1] & F.rlike(value, F.lit("^[0-9]+$"))
    return (
        F.when(kind == "email", F.rlike(value, F.lit(NO_EMAIL)))
        .when(kind == "card", ~luhn(value) | (F.rlike(value, F.lit(NO_CARD)) & ~told))
        .when(kind == "ip", ~octets(value))
        .when(kind == "phone", F.rlike(value, F.lit(NO_PHONE)) & ~told)
        .otherwise(F.lit(False))
    )


def proposals(text: Column, strict: Column) -> Column:
    """Proposals as structs of ``span``, feature ``bits``, ``known`` and ``wrong``.

    ``known`` tells whether a strict span of the kind covers it, ``wrong`` whether it is a clear non-match.
    """

    def one(span: Column) -> Column:
        bits = reduce(lambda a, b: a + b, [F.coalesce(f.cast("int"), F.lit(0)) * (1 << i) for i, f in enumerate(features(text, span))])
        known = F.exists(strict, lambda s: (s["kind"] == span["kind"]) & overlap(s, span))
        return F.struct(span.alias("span"), bits.alias("bits"), known.alias("known"), (~known & non_match(text, span)).alias("wrong"))

    return F.transform(proposed_spans(text), one)


def fit_selector(docs: DataFrame, text: str = "text") -> tuple[list[Tree], dict[str, float]]:
    """Trees and a threshold for each kind, from all proposals of ``docs`` and ``EXAMPLES``.

    What reaches the driver is one row per combination of features, at most 2 ** 12.
    """
    examples = docs.sparkSession.range(1).select(F.explode(F.array(*[F.lit(e) for e in EXAMPLES])).alias("t"))
    found = docs.select(whole_text(text).alias("t")).union(examples).select("t", strict_spans(F.col("t")).alias("strict"))
    counts = (
        found.select((F.pmod(F.xxhash64("t"), F.lit(4)) == 0).alias("held"), F.explode(proposals(F.col("t"), F.col("strict"))).alias("p"))
        .where("p.known or p.wrong")
        .groupBy("p.bits")
        .agg(
            F.count_if(~F.col("held")).alias("n"),
            F.count_if(F.col("p.known") & ~F.col("held")).alias("known"),
            F.count_if(F.col("p.known") & F.col("held")).alias("held_known"),
        )
        .collect()
    )
    counts = sorted(counts, key=lambda r: r["bits"])
    trees = fit([Combination(r["bits"], r["n"], r["known"]) for r in counts if r["n"]], N_FEATURES)
    kind_of = lambda bits: next((k for i, k in enumerate(KINDS[:3]) if bits >> i & 1), KINDS[3])

    def threshold(kind: str) -> float:
        own = [r for r in counts if kind_of(r["bits"]) == kind]
        # A small corpus may have no confirmed span among the held-out texts.
        part = "held_known" if any(r["held_known"] for r in own) else "known"
        return min(SURE, recall_threshold({r["bits"]: r[part] for r in own}, trees, RECALL))

    return trees, {k: threshold(k) for k in KINDS}


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``strict_spans`` and ``pii_spans`` added, arrays of spans.

    ``pii_spans`` holds the strict spans and the selected proposals that overlap none of
    them, by kind, then start.  A null text has no spans; rows are neither dropped nor merged.
    """
    trees, thresholds = fit_selector(docs, text)

    def selected(strict: Column) -> Column:
        def passes(p: Column) -> Column:
            threshold = reduce(lambda other, k: F.when(p["span"]["kind"] == k, thresholds[k]).otherwise(other), KINDS, F.lit(float("inf")))
            return ~p["wrong"] & (compiled(trees, p["bits"]) >= threshold) & ~F.exists(strict, lambda s: overlap(s, p["span"]))

        return F.transform(F.filter(proposals(whole_text(text), strict), passes), lambda p: p["span"])

    others = [c for c in docs.columns if c not in ("strict_spans", "pii_spans")]
    strict = docs.select(*others, strict_spans(whole_text(text)).alias("strict_spans"))
    return strict.withColumn("pii_spans", F.concat("strict_spans", selected(F.col("strict_spans"))))


def by_kind(spans: Column) -> Column:
    """Spans by kind as listed, then start."""
    of_kind = lambda kind: F.filter(spans, lambda s: s["kind"] == kind)
    return F.concat(*[in_order(of_kind(k), KINDS) for k in KINDS])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    All rows and columns stay, whatever their names; a null text stays null.
    """
    found = find_personal_data(docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("others"), F.col(text).alias("text")))
    clean = replaced(F.col("text"), in_order(F.col("pii_spans"), KINDS))
    return found.select(*[clean.alias(c) if c == text else F.col("others")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts, digest and positions."""
    found = find_personal_data(read_documents(spark, data_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS],
        F.sha2(described(F.col("strict_spans")), 256).alias("base_sha256"),
        described(by_kind(F.col("pii_spans"))).alias("spans"),
    )
