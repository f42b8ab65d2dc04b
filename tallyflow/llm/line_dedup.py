"""Removal of boilerplate lines by their frequency within each site.

A line is boilerplate on a site when it stands on a larger share of the site's pages than
a given ratio.  The same line may be content on another site, so every site is judged by
its own pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.tables import read_documents, stored

BOILERPLATE_RATIO = 0.005
# On a small site a share means little: a line must also stand on this many pages.
LEAST_PAGES = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _bare(line: Column) -> Column:
    """A line without the white space around it; what is left makes two lines the same."""
    return F.trim(line, F.lit(" \t\r"))


def _line_keys(text: Column) -> Column:
    bare = F.filter(F.transform(_lines(text), _bare), lambda line: line != "")
    return F.array_distinct(F.transform(bare, lambda line: F.xxhash64(line)))


def boilerplate_lines(pages: DataFrame, site: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """One row per site with boilerplate: ``site`` and the keys of its boilerplate lines.

    A page counts once for a line however often it repeats it, and copies of a page count
    as one page, so that they do not make their own lines frequent.  A site has at most
    (lines per page) / ``ratio`` such lines, so the lists stay short.
    """
    page = F.xxhash64(F.col(text))
    total = pages.groupBy(F.col(site).alias("site")).agg(F.count_distinct(page).alias("pages"))
    counted = (
        pages.select(F.col(site).alias("site"), page.alias("page"), _line_keys(F.col(text)).alias("lines"))
        .distinct()
        .select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_pages)
    )
    return (
        counted.join(total, counted["site"].eqNullSafe(total["site"]))
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy(counted["site"])
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
    count_as: str | None = "n_lines_dropped",
) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text``, and their number added.

    All rows stay, in all columns; blank lines stay too.  A null text stays null, and rows
    with a null site form a site of their own.  The number of lines dropped is named
    ``count_as``, which replaces a column of that name; None leaves it out.
    """
    # Stored, so that its size is known and texts are shuffled only if there is too much to broadcast.
    found = stored(boilerplate_lines(pages, site, text, ratio, least_pages), "boilerplate")
    others = [c for c in pages.columns if c not in (text, count_as)]
    packed = F.struct(F.col(site).alias("site"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    rows = pages.select(packed.alias("page"), F.col(text).alias("text"))
    joined = rows.join(found, F.col("page.site").eqNullSafe(found["site"]), "left")
    hits = F.array_intersect(_line_keys(F.col("text")), "boilerplate")
    marked = joined.withColumn("hits", F.when(F.col("boilerplate").isNotNull(), hits))
    kept = F.filter(_lines(F.col("text")), lambda line: (_bare(line) == "") | ~F.array_contains("hits", F.xxhash64(_bare(line))))
    cleaned = marked.withColumn("kept", F.when(F.size("hits") > 0, kept))
    changed = F.col("kept").isNotNull()
    columns = {c: F.col("page")[f"c{i}"] for i, c in enumerate(others)}
    columns[text] = F.when(changed, F.array_join("kept", "\n")).otherwise(F.col("text"))
    n_lines = F.when(changed, F.size(_lines(F.col("text"))) - F.size("kept")).otherwise(0).cast("long")
    return cleaned.select(
        *[columns[c].alias(c) for c in pages.columns if c != count_as],
        *([] if count_as is None else [n_lines.alias(count_as)]),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's boilerplate lines removed."""
    return drop_boilerplate(read_documents(spark, data_dir)).select("doc_id", "source", "n_lines_dropped", "text")
