"""Benchmark passages in documents, also with other numbers, names or units.

Words become a template: numbers, capitalised words and units are typed placeholders. Documents and
benchmark items that share a window of the template are joined on its hash. What stands in the
placeholders must then be consistent: wherever the item repeats a value, so does the document. Each
occurrence of an item in a document is judged on its own.

Some copies have no template to go by: short items, passages full of names, and texts in capitals.
So windows are also joined on their very words, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import stored

#: Words in a window, and how many of them must not be placeholders in a template.
WINDOW, LITERAL = 8, 4
#: An item of fewer words is too common to be found inside a text: it must be all of the text.
LEAST_WORDS = 4
#: Units of measure and money that a re-worded question may swap.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "ton", "tons", "ounce", "ounces", "pound", "pounds", "ml", "l", "liter",
    "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes",
    "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "cent",
    "cents", "dollar", "dollars", "euro", "euros", "percent", "degree", "degrees",
)
_SIGNS = ".,;:!?()[]{}<>\"'`´«»“”‘’…*_#$%&+-=/\\|~^€£"


def _words(text: Column) -> Column:
    """Words without the signs around them; runs of signs alone are left out."""
    return F.filter(F.transform(F.split(text, r"[\s]+"), lambda x: F.btrim(x, F.lit(_SIGNS))),
                    lambda x: x != "")


def _kind(word: Column) -> Column:
    """The placeholder for a word: a number, a name (any word with a capital) or a unit; else null."""
    return (F.when((word >= "0") & (word < ":"), 0).when(F.lower(word) != word, 1)
            .when(word.isin(*UNITS), 2))


def _windows(words: Column, size: int, short: list[int]) -> Column:
    """For each place in ``words`` the hashes of the windows that start there: ``size`` words as a
    template, as many in lower case, and in lower case each number of words in ``short``.

    Near the end of the text windows are as long as the text goes on.
    """
    # Each outer lambda binds a value, so that it is computed once and not for every window.
    hashed = lambda w: F.struct(
        F.transform(w, lambda x: F.coalesce(_kind(x).cast("long"), F.xxhash64(x))).alias("template"),
        F.transform(w, lambda x: F.xxhash64(F.lower(x))).alias("exact"))
    at = lambda x, k: F.array(F.xxhash64(F.slice(x["template"], k, size)), *[
        F.xxhash64(F.slice(x["exact"], k, n)) for n in (size, *short)])
    places = lambda x: F.when(F.size(x["exact"]) > 0, F.transform(
        F.sequence(F.lit(1), F.size(x["exact"])), lambda k: at(x, k)))
    return F.transform(F.transform(F.array(words), hashed), places)[0]


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id``, ``spot`` and ``window`` of each benchmark window: the very words, and the template
    where it has enough literal words. An item of fewer than ``size`` words is one window."""
    last = F.greatest(F.size("words") - (size - 1), F.lit(1))
    spots = (items.select("item_id", "words", F.posexplode(_windows(F.col("words"), size, []))
                          .alias("place", "window")).withColumn("spot", F.col("place") + 1)
             .where(F.col("spot") <= last))
    literal = F.size(F.filter(F.slice("words", F.col("spot"), size), lambda x: _kind(x).isNull()))
    template = F.when((literal >= LITERAL) & (F.size("words") >= size), F.col("window")[0])
    return (spots.select("item_id", "spot", F.explode(F.array(template, F.col("window")[1]))
                         .alias("window")).where("window is not null").distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The benchmark items that each document contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns a row
    per document and item: ``doc_id``, ``item_id``, ``windows`` (how many of the item's windows the
    document has) and ``verbatim`` (false where values in placeholders differ in every occurrence).
    An item of fewer than ``size`` words is found where all its words follow each other, and one of
    fewer than ``LEAST_WORDS`` where it is the whole text. Texts that are null or without words match
    nothing.
    """
    items = stored(benchmark.select("item_id", _words(F.col("text").cast("string")).alias("words"))
                   .where(F.size("words") > 0).dropDuplicates(), "items")
    count = F.size("words")
    short = [r.n for r in items.where((count >= LEAST_WORDS) & (count < size))
             .select(count.alias("n")).distinct().collect()]  # fewer than a window has words
    windows = stored(_item_windows(items, size), "item-windows")
    text = F.col("text").cast("string")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", text).alias("_doc"), text.alias("text"))
    # Spark broadcasts the benchmark's windows if the stored table is small, else it shuffles.
    found = stored(
        keyed.select("_doc", F.posexplode(_windows(_words(F.col("text")), size, sorted(short)))
                     .alias("place", "windows"))
        .select("_doc", "place", F.explode("windows").alias("window"))
        .join(windows, "window").select("_doc", (F.col("place") + 1).alias("place"),
                                        "item_id", "spot").distinct(), "shared-windows")
    again = stored(
        keyed.join(stored(found.select("_doc").distinct(), "hit-documents"), "_doc", "left_semi")
        .dropDuplicates(["_doc"]).select("doc_id", "_doc", _words(F.col("text")).alias("has")),
        "hit-texts")
    whole = (F.size("words") >= LEAST_WORDS) | (F.size("words") == F.size("has"))
    pairs = (found.join(again, "_doc").join(items, "item_id").where(whole)
             .select("doc_id", "_doc", "item_id", "place", "spot",
                     F.slice("has", F.col("place"), F.least(F.size("words"), F.lit(size)))
                     .alias("has"),
                     F.slice("words", F.col("spot"), size).alias("asks")))
    values = F.transform(
        F.filter(F.arrays_zip("asks", "has"), lambda x: _kind(x["asks"]).isNotNull()),
        lambda x: F.struct(F.lower(x["asks"]).alias("asks"), F.lower(x["has"]).alias("has")))
    # Windows of one occurrence lie equally far from their spots in the item.
    slots = pairs.select("doc_id", "_doc", "item_id", "spot", (F.col("place") - F.col("spot"))
                         .alias("shift"), F.explode_outer(values).alias("slot"))
    # One value in the item must be one value in the document, and the other way round.
    return (slots.groupBy("doc_id", "_doc", "item_id", "shift").agg(
        F.collect_set("spot").alias("spots"),
        F.size(F.collect_set("slot")).alias("pairs"),
        F.size(F.collect_set("slot.asks")).alias("asked"),
        F.size(F.collect_set("slot.has")).alias("given"),
        F.coalesce(F.bool_and(F.col("slot.asks") == F.col("slot.has")), F.lit(True))
        .alias("verbatim"))
        .where("verbatim or (pairs = asked and pairs = given)")
        .groupBy("doc_id", "_doc", "item_id").agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("spots")))).cast("long")
            .alias("windows"),
            F.bool_or("verbatim").alias("verbatim"))
        .select("doc_id", "item_id", "windows", "verbatim").distinct())


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; documents without id stay."""
    found = stored(contaminated(docs, benchmark, size).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
