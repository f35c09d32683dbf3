"""Boilerplate lines by how many different pages of a site carry them.

Near copies of a page share its lines too, but those are its text. So a line counts once for each
family of near copies, and a small share of a site's pages is enough to call it boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import salted_lookup, stored

#: A line on different pages that make up more than this share of a site is boilerplate ...
RATIO = 0.01
#: ... if there are at least so many of them, or on a smaller site half of its pages and two at least.
LEAST_PAGES = 5
#: A line on more than this share of a site's pages is boilerplate even if they are much alike.
ANY_RATIO = 0.1
#: Phrases by which near copies are recognised: the first and last in so many scattered orders.
ORDERS = 2


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _name(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _enough(least_pages: int) -> Column:
    """Whether ``n`` different pages of a host with so many ``pages`` can tell what is boilerplate."""
    half = F.greatest(F.ceil(F.col("pages") / 2), F.lit(min(2, least_pages)))
    return F.col("n") >= F.least(F.lit(least_pages), half)


def _samples(host: Column, text: Column) -> Column:
    """Hashes of a few phrases of three words, which near copies have in common and other pages do
    not."""
    # The outer lambda binds the words, so that they are computed once and not for every phrase.
    phrases = lambda order: F.transform(F.array(F.split(F.trim(text), r"\s+")), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))),
        lambda k: F.xxhash64(F.lit(order), F.get(w, k), F.get(w, k + 1), F.get(w, k + 2))))[0]
    ends = [F.transform(F.array(phrases(k)), lambda x: F.struct(
        F.array_min(x).alias("low"), F.array_max(x).alias("high")))[0] for k in range(ORDERS)]
    return F.flatten(F.transform(F.array(*ends), lambda x: F.array(
        F.xxhash64(host, x["low"]), F.xxhash64(host, x["high"]))))


def _different_pages(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """``n`` per ``_host`` and ``line`` of ``frequent``: on how many different pages it is, where a
    family of near copies counts as one page.

    Near copies are told by the text without the frequent lines. Where these are most of the page,
    its whole text counts.
    """
    lists = stored(frequent.groupBy("_host").agg(F.collect_set("line").alias("_frequent")),
                   "frequent-lines-of-hosts")
    text, known = F.col("_text"), lambda x: F.array_contains("_frequent", _name(x))
    rest = F.array_join(F.filter(_lines(text), lambda x: ~known(x)), "\n")
    framed = (salted_lookup(pages, lists, "_host", "_text")
              .withColumn("lines", F.array_intersect(F.transform(_lines(text), _name), "_frequent"))
              .where(F.size("lines") > 0).withColumn("rest", rest))
    own = F.when(2 * F.length("rest") >= F.length(text), F.col("rest")).otherwise(text)
    samples = stored(
        framed.select("_host", F.xxhash64(text).alias("text"), "lines",
                      _samples(F.col("_host"), own).alias("samples"))
        .dropDuplicates(["_host", "text"])
        .select("_host", "text", "lines", F.explode("samples").alias("sample")), "page-samples")
    copies = stored(samples.groupBy("sample").agg(F.count("*").alias("copies")).where("copies > 1"),
                    "shared-samples")
    return (salted_lookup(samples, copies, "sample", "text").groupBy("_host", "text")
            .agg(F.first("lines").alias("lines"), F.max(F.coalesce("copies", F.lit(1))).alias("copies"))
            .select("_host", F.explode("lines").alias("line"), (1 / F.col("copies")).alias("part"))
            .groupBy("_host", "line").agg(F.round(F.sum("part"), 6).alias("n")))


def boilerplate_lines(pages: DataFrame, host_column: str, text_column: str,
                      ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per host, the hashes of its boilerplate lines as ``_common``.

    Pages with equal text count once, and so do near copies unless a line is on more than
    ``ANY_RATIO`` of all pages. A host has at most (lines per page / ``ratio``) such lines, so the
    array stays small however many pages there are. Blank lines are never boilerplate.
    """
    host = F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("_host")
    text = F.col(text_column).cast("string")
    found = F.array_distinct(F.transform(
        F.filter(_lines(text), lambda x: F.trim(x) != ""), _name))
    texts = stored(pages.select(host, F.xxhash64(text).alias("text"), found.alias("found"))
                   .where("found is not null").groupBy("_host", "text")
                   .agg(F.first("found").alias("found")), "page-lines")
    totals = stored(texts.groupBy("_host").agg(F.count("*").alias("pages")), "page-counts")
    counts = (texts.select("_host", F.explode("found").alias("line"))
              .groupBy("_host", "line").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min(2, least_pages)))
    frequent = stored(salted_lookup(stored(counts, "line-counts"), totals, "_host", "line")
                      .where((F.col("n") > ratio * F.col("pages")) & _enough(least_pages)),
                      "frequent-lines")
    different = _different_pages(pages.select(host, text.alias("_text")), frequent)
    framing = (salted_lookup(different, totals, "_host", "line")
               .where((F.col("n") > ratio * F.col("pages")) & _enough(least_pages)))
    always = frequent.where((F.col("n") >= least_pages)
                            & (F.col("n") > max(ratio, ANY_RATIO) * F.col("pages")))
    return (framing.select("_host", "line").union(always.select("_host", "line"))
            .groupBy("_host").agg(F.collect_set("line").alias("_common")))


def without_boilerplate(pages: DataFrame, host_column: str = "source", text_column: str = "text",
                        ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` with the boilerplate lines of their host taken out of the text.

    All columns and rows stay. A page that has no other lines keeps its text: such pages are
    copies of each other, not pages with a frame around them. Null and empty texts stay as they
    are, and pages without a host are judged together.
    """
    common = stored(boilerplate_lines(pages, host_column, text_column, ratio, least_pages),
                    "boilerplate")
    text, row = F.col("_text"), F.struct(*[F.col(f"`{c}`") for c in pages.columns])
    hosted = salted_lookup(
        pages.select(row.alias("_row"), F.col(text_column).cast("string").alias("_text"),
                     F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("_host")),
        common, "_host", "_text")
    rest = F.filter(_lines(text), lambda x: ~F.array_contains("_common", _name(x)))
    left = F.exists(rest, lambda x: F.trim(x) != "")
    cleaned = F.when(F.col("_common").isNotNull() & left, F.array_join(rest, "\n"))
    return hosted.select(*[
        F.coalesce(cleaned, text).alias(c) if c == text_column else F.col("_row")[c].alias(c)
        for c in pages.columns])
