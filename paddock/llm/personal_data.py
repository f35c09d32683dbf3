"""Personal data in texts: sure patterns, and look-alikes that boosted trees judge.

Generous patterns propose spans, which may overlap. Gradient-boosted trees judge each by its format
and context. They learn from sure spans rewritten into other notations, on a bounded sample, and the
threshold is set on documents that they have not seen. Spans that pass the strict checks always
count; the trees add others.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import stored

KINDS = ("email", "ip", "card", "phone")
#: Patterns of the strict checks; the look-behinds only save attempts that cannot match.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_DOT = r" ?(?:\.|[(\[](?:dot|\.)[)\]]) ?"
#: Generous patterns: spelled-out addresses, and groups of digits in any common notation.
WIDE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[a-z0-9-]++"
             r"(?: ?(?:\.|[(\[]dot[)\]]) ?[a-z0-9-]++)++",
    "ip": rf"(?i)(?<![0-9.])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}(?!\.?[0-9])",
    "card": r"(?<![0-9A-Za-z.])[0-9](?:[ ._/-]{0,3}+[0-9]){14,18}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.])[+(]?[0-9](?:[ ()./-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z])",
}
#: Other notations of sure spans, as replacements one after another.
REWRITTEN = {
    "email": ((r"@", " (at) "), (r"\.(?=[^()]*$)", " (dot) ")),
    "ip": ((r"\.", "[.]"),),
    "card": ((r"[ -]", ""), (r"([0-9]{4})(?=[0-9])", "$1.")),
    "phone": ((r"^\+[0-9]{1,3}?(?=[^0-9]|[0-9]{7,10}$)[ .-]*", ""),),
}
#: Documents that the trees learn from at most, and the precision that the threshold must reach.
SAMPLE, PRECISION = 4_000, 0.98
#: Characters before a span that count as its context, and words that announce personal data.
CONTEXT = 24
HINTS = r"(?i)\b(tel|phone|call|fax|mobile|mail|contact|card|visa|account|write|reach)"


class Judge(NamedTuple):
    """Boosted trees as one SQL expression over an array ``f``, and the least score to accept."""

    score: str
    least: float


def spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (exclusive, in code points) and ``value`` of every match, in order."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    matched = F.filter(parts, lambda x: x["value"].isNotNull())
    return F.aggregate(matched, F.struct(F.lit(0).alias("at"), none.alias("spans")), add,
                       lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern also has the right numbers."""
    digits = _digits(value)
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda x: F.ltrim(x, F.lit("0")))
        return F.forall(parts, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15)


def _sure(text: Column, kind: str) -> Column:
    """Spans of a kind that pass the strict checks."""
    sign = {"email": "@", "phone": "+", "ip": "."}.get(kind)
    there = F.contains(text, F.lit(sign)) if sign else F.lit(True)
    there = there if kind == "email" else there & F.col("_digits")
    found = F.filter(spans(text, STRICT[kind]), lambda x: _passes(kind, x["value"]))
    return F.when(there, found).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _right_numbers(kind: str, value: Column) -> Column:
    """``_passes`` for any notation."""
    return _passes(kind, F.regexp_replace(value, "[^0-9]+", ".") if kind == "ip" else value)


def _announced(text: Column, span: Column) -> Column:
    return F.rlike(_before(text, span), F.lit(HINTS))


def _before(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)),
                       F.least(span["start"], F.lit(CONTEXT)))


def _features(text: Column, span: Column, kind: str) -> Column:
    """Format of a span and its context, as numbers.

    The signs that the strict patterns ask for (``@`` and a leading ``+``) are left out, so that the
    trees learn what else such spans look like. So are announcing words, which the labels use.
    """
    value, digits = span["value"], _digits(span["value"])
    before = _before(text, span)
    after = F.substring(text, span["end"] + 1, F.lit(1))
    yes = lambda condition: condition.cast("double")
    return F.array(*[x.cast("double") for x in (
        F.length(value), F.length(digits), F.size(F.split(value, "[^0-9]+")),
        yes(F.contains(value, F.lit("("))), yes(F.contains(value, F.lit("."))),
        yes(F.contains(value, F.lit("-"))), yes(F.contains(value, F.lit("/"))),
        yes(F.rlike(value, F.lit("[A-Za-z]"))), F.lit(KINDS.index(kind)), yes(_right_numbers(kind, value)),
        yes(F.rlike(before, F.lit("[0-9] ?$"))), yes(F.rlike(after, F.lit("[ ,.;]"))))])


def _proposed(text: Column, kind: str) -> Column:
    """Spans of the generous pattern of a kind, with what the trees look at as ``f``."""
    return F.transform(spans(text, WIDE[kind]), lambda x: F.struct(
        F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        _features(text, x, kind).alias("f")))


def spans_of(kind: str) -> Column:
    """All spans of a kind in a result of ``personal_data``: ``start``, ``end`` and ``kind``, in
    order."""
    part = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                              F.lit(kind).alias("kind"))
    more = F.filter("added", lambda x: x["kind"] == kind)
    return F.array_sort(F.concat(F.transform(kind, part), F.transform(more, part)))


def _marked(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id``, the text's ``sure`` spans by kind, and ``proposed`` spans that overlap none."""
    text = F.col("_text")
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumn("_digits", F.rlike(text, F.lit("[0-9]")))
    rows = rows.select("*", *[_sure(text, kind).alias(kind) for kind in KINDS])
    wide = F.when(F.col("_digits") | F.rlike(text, F.lit(r"@|[(\[]at[)\]]")),
                  F.concat(*[_proposed(text, kind) for kind in WIDE]))
    return rows.withColumn("_wide", wide)


def _overlaps(span: Column) -> Column:
    """Whether a span shares a character with a sure one."""
    return F.exists(F.concat(*KINDS), lambda x: (x["start"] < span["end"])
                    & (span["start"] < x["end"]))


def _examples(marked: DataFrame) -> DataFrame:
    """``doc_id``, features ``f`` and ``label`` of spans whose label does not depend on notation.

    Personal data are the sure spans in another notation, each in its own context. Other spans are
    proposed ones that are not sure, unless their numbers are right and the context announces them:
    those may well be personal data, and are left out.
    """
    text, x = F.col("_text"), F.col("x")
    parts = []
    for kind in KINDS:
        other = x["value"]
        for pattern, replacement in REWRITTEN[kind]:
            other = F.regexp_replace(other, pattern, replacement)
        again = (marked.select("doc_id", "_text", F.explode(kind).alias("x"))
                 .select("doc_id", _before(text, x).alias("before"), other.alias("other"),
                         F.substring(text, x["end"] + 1, F.lit(CONTEXT)).alias("after"))
                 .select("doc_id", F.length("before").alias("at"), F.length("other").alias("n"),
                         F.concat("before", "other", "after").alias("_text")))
        parts.append(again.select("doc_id", "at", "n", F.explode(_proposed(text, kind)).alias("x"))
                     .where((x["start"] < F.col("at") + F.col("n")) & (x["end"] > F.col("at")))
                     .select("doc_id", "x.f", F.lit(1.0).alias("label")))
        value = F.substring(text, x["start"] + 1, x["end"] - x["start"])
        parts.append(marked.select("doc_id", "_text", *KINDS, F.explode("_wide").alias("x"))
                     .where((x["kind"] == kind) & ~_overlaps(x)
                            & ~(_right_numbers(kind, value) & _announced(text, x)))
                     .select("doc_id", "x.f", F.lit(0.0).alias("label")))
    return reduce(DataFrame.union, parts)


def trained(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            sample: int = SAMPLE) -> Judge | None:
    """Trees fitted on the spans of at most ``sample`` documents with any; None if the sample has
    spans of one sort only, so that there is nothing to learn."""
    has = F.rlike(F.col(text_column).cast("string"), F.lit(r"[0-9]{3}|@"))
    some = docs.where(has).orderBy(F.xxhash64(id_column)).limit(sample)
    marked = stored(_marked(some, id_column, text_column), "sampled-texts")
    rows = stored(_examples(marked).select(
        array_to_vector("f").alias("features"), "label",
        (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("test")), "proposed-spans")
    seen = rows.where("not test").coalesce(1)
    if seen.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(seen)
    judged = model.transform(rows.where("test")).select(
        (F.floor(vector_to_array("probability")[1] * 1000) / 1000).alias("p"), "label")
    # At most a thousand different rounded scores come back.
    levels = judged.groupBy("p").agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect()
    least, good, n = 2.0, 0.0, 0
    for p, right, count in sorted(levels, reverse=True):
        good, n = good + right, n + count
        if good >= PRECISION * n:
            least = p
    trees = " + ".join(f"{w} * {_expression(t.toDebugString)}"
                       for w, t in zip(model.treeWeights, model.trees, strict=True))
    return Judge(f"1 / (1 + exp(-2 * ({trees})))", float(least))


def _expression(tree: str) -> str:
    """A printed decision tree as a SQL expression over the array ``f``."""
    lines = iter(tree.splitlines()[1:])

    def node() -> str:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return f"({line.split()[1]}D)"
        feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)  # the matching "Else"
        return f"IF(f[{feature}] <= {bound}D, {low}, {node()})"

    return node()


def personal_data(docs: DataFrame, judge: Judge | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Personal data of every document, one row per row of ``docs``.

    Returns ``doc_id``, an array of sure spans for each of ``KINDS``, and ``added``: the proposed
    spans with a ``kind`` that ``judge`` accepts and that overlap no sure span. A null or empty text
    has none.
    """
    marked = _marked(docs, id_column, text_column)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    if judge is None:
        return marked.select("doc_id", "_text", *KINDS, none.alias("added"))
    free = F.filter("_wide", lambda x: ~_overlaps(x))
    accepted = F.expr(f"filter(_free, x -> {judge.score.replace('f[', 'x.f[')} >= {judge.least}D)")
    added = F.transform(accepted, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return marked.withColumn("_free", free).select(
        "doc_id", "_text", *KINDS, F.coalesce(added, none).alias("added"))


def redacted(found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every span of ``personal_data`` replaced by its kind."""
    text = F.col("_text")

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
        label = F.when(x["start"] >= done["at"], F.concat(F.lit("["), x["kind"], F.lit("]")))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.concat(done["out"], gap, F.coalesce(label, F.lit(""))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return found.select("doc_id", F.aggregate(
        F.array_sort(F.concat(*map(spans_of, KINDS))), start, step,
        lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text)))).alias("text"))
