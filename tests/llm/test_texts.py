"""Page text, personal data, benchmark passages, quality and site lines."""

from __future__ import annotations

import random
import re

import numpy as np

from paddock.llm import contamination, personal_data, quality, site_lines
from paddock.llm.html_text import page_text, with_text


def test_page_text_keeps_the_layout():
    page = """<html><head><title>no</title></head><body><h1>Top</h1><p>One<p>Two <b>bold</b>
      text<ul><li>a<li>b<ol start=3><li>c</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>5
      </table><div hidden>no</div><p style="display:none">no</p><pre>a  b
  c</pre>x<br>y &amp; z<script>no</script>"""
    assert page_text(page) == ("Top\n\nOne\n\nTwo bold text\n\n- a\n- b\n\n  3. c\n\n"
                               "Name       N\nlong name  5\n\na  b\n  c\n\nx\ny & z")


def test_page_text_of_odd_pages(spark):
    assert [page_text(x) for x in (None, "", "plain", "</p></div>a <td>b")] == ["", "", "plain", "a b"]
    assert "deep" in page_text("<div>" * 5000 + "deep")
    pages = spark.createDataFrame([(1, "<p>a"), (2, None)], "page_id long, html string")
    assert [r.text for r in with_text(pages).orderBy("page_id").collect()] == ["a", ""]


def test_page_text_without_head_end_and_beside_cells():
    assert page_text("<head><title>T</title><p>Hello") == "Hello"
    assert page_text("<head><meta charset=x>\n<style>p {}</style>\nHello <b>you</b>") == "Hello you"
    assert page_text("<table><tbody>one<tr>two<td>a<td>b<tr><td>c</table>") == "onetwo\na  b\nc"
    assert page_text("<table><tbody><div>one</div><tr><td>a</table>") == "one\na"


def test_page_text_of_deep_and_unclosed_elements():
    inner = "one<div>two</div><table><tr><td>a<td>b<tr><td>c<td>d</table>"
    assert page_text("<div>" * 5000 + inner) == "one\ntwo\n\na  b\nc  d"
    assert page_text("<p><table><tr><td>" + "<span>" * 20_000 + "<div>x</div></i>" * 20_000) == \
        "\n".join("x" * 20_000)


def test_cells_over_several_columns():
    assert page_text("<table><tr><th colspan=2>Wide<th>N<tr><td>long<td>b<td>c</table>") == \
        "Wide     N\nlong  b  c"
    assert page_text("<table><tr><th colspan=2>Very wide<th>N<tr><td>a<td>b<td>c</table>") == \
        "Very wide  N\na  b       c"
    assert page_text("<table><tr><td colspan=999999>a<td>b<tr><td colspan=0>c</table>") == "a  b\nc"


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text):
    """The sure spans with Python's own patterns."""
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)}
    return {kind: [m.span() for m in re.finditer(pattern, text) if good(m[0])]
            for kind, (pattern, good) in rules.items()}


def test_sure_personal_data_equals_plain_patterns(spark):
    # All addresses and numbers here are made up for the test.
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "a@b.c_d@e.f", "1.2.3.4", "1.2.3.4.5", "256.1.1.1", "001.02.3.255",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+1 (826) 555-4081",
             "+1", "+12 3", "é", "😀", " ", "\n", ".", "-", "@", "+", "7", "00", "word", "(", "12345678"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", ""]) for _ in range(rng.randrange(25)))
             for _ in range(400)] + ["", None, "9" * 3000, "a" * 30_000 + "@b.cd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_data(docs, None)
    for row in found.collect():
        want = plain_spans(texts[row.doc_id] or "")
        assert {k: [(s.start, s.end) for s in row[k]] for k in want} == want, texts[row.doc_id]
    clean = {r.doc_id: r.text for r in personal_data.redacted(found).collect()}
    assert clean[len(texts) - 1] == "[email]" and clean[len(texts) - 3] == ""


def test_trees_add_look_alikes_and_keep_sure_spans(spark):
    # Made-up numbers: announced phone numbers are sure or look-alikes, plain counts are neither.
    rng, texts = random.Random(5), []
    for k in range(300):
        number = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        texts += [f"call +1 {number} now", f"about {rng.randrange(10**7, 10**8)} items were sold"]
    docs = spark.createDataFrame(
        [*enumerate(texts), (9999, "call (212) 555-0147 now")], "doc_id long, text string")
    judge = personal_data.trained(docs.where("doc_id < 600"))
    rows = {r.doc_id: r for r in personal_data.personal_data(docs, judge).collect()}
    assert all(len(rows[k].phone) == 1 for k in range(0, 600, 2))
    assert not any(rows[k].added for k in range(600))
    assert [(x.kind, x.start, x.end) for x in rows[9999].added] == [("phone", 5, 19)]
    assert personal_data.trained(docs.limit(0)) is None


def test_trees_add_common_look_alikes_of_every_kind(spark):
    # All addresses and numbers here are made up for the test.
    rng, texts = random.Random(9), []
    for k in range(200):
        number = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        ip = [str(rng.randrange(1, 255)) for _ in range(4)]
        texts += [f"call +1 {number} now", f"call {number} now", f"write to a{k}@site.com today",
                  f"write to a{k} (at) site (dot) com today", f"from {'.'.join(ip)} again",
                  "pay by 4111 1111 1111 1111 now", f"about {rng.randrange(10**7, 10**8)} were sold",
                  f"part {rng.randrange(10**15, 10**16)} is sold out"]
    extra = ["from 10[.]1[.]2[.]3 again", "pay by 4111.1111.1111.1111 now"]
    docs = spark.createDataFrame(list(enumerate(texts + extra)), "doc_id long, text string")
    judge = personal_data.trained(docs.where(f"doc_id < {len(texts)}"))
    kinds = {r.doc_id: {x.kind for x in r.added}
             for r in personal_data.personal_data(docs, judge).collect()}
    assert all(kinds[k] == {"phone"} for k in range(1, len(texts), 8))
    assert all(kinds[k] == {"email"} for k in range(3, len(texts), 8))
    assert not any(kinds[k] for k in range(6, len(texts), 8))
    assert "ip" in kinds[len(texts)] and "card" in kinds[len(texts) + 1]


def test_benchmark_items_are_found_with_other_values(spark):
    item = ("a train leaves Paris with 120 people and drives 80 km per hour until it stops in Lyon "
            "where 120 people leave the train")
    changed = item.replace("120", "75").replace("Paris", "Rome").replace("80", "60")
    broken = item.replace("120", "75", 1)  # the repeated value is no longer the same
    rows = [(1, f"Well. {item}. And so on"), (2, f"x {changed} y"), (3, broken),
            (4, "nothing of the kind happens in this text at all today"), (5, None), (6, ""),
            (7, "A B C D E F G H I J " * 9), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, "too short"), (12, None), (13, "A B C " * 5)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in contamination.contaminated(docs, bench)
             .collect()}
    assert found == {(1, 10, True), (2, 10, False), (None, 10, True)}
    left = contamination.without_benchmark(docs, bench)
    assert {r.doc_id for r in left.collect()} == {3, 4, 5, 6, 7, None}
    assert contamination.contaminated(docs.limit(0), bench).count() == 0
    assert contamination.contaminated(docs, bench.limit(0)).count() == 0


def test_each_occurrence_of_a_benchmark_item_counts_on_its_own(spark):
    item = ("The train from Paris leaves at 9 and it arrives there at 12. "
            "The train from Rome leaves at 8 and it arrives there at 11")
    single = "a farmer has 12 cows and sells 5 of them on the market, how many are left"
    docs = spark.createDataFrame(
        [(1, item), (2, f"{single}? Again: {single.replace('12', '5')}")], "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, single)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in contamination.contaminated(docs, bench)
             .collect()}
    assert found == {(1, 10, True), (2, 11, True)}


def test_benchmark_items_without_a_template(spark):
    short, names = "How deep is the oldest well?", "Anna Berg, Carl Dahl, Eva Falk and Gustav Holm met"
    long = "a farmer has 12 cows and sells 5 of them on the market"
    bench = spark.createDataFrame([(1, short), (2, names), (3, long), (4, "Why not?"), (5, " ")],
                                  "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"Quiz. {short} Nobody knew."), (2, f"They say {names} in May."), (3, long.upper()),
         (4, "why not"), (5, "Why not? We had time."), (6, "How deep is the oldest river?"),
         (7, "Ida Berg, Carl Dahl, Eva Lind and Gustav Holm met"), (8, "the oldest well?"), (9, "?"),
         (10, long.title())], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in contamination.contaminated(docs, bench)
             .collect()}
    assert found == {(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (10, 3, True)}


def test_quality_model_separates_unseen_texts(spark):
    # Texts with signs after every word are made up as bad ones.
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "ra") for b in ("ta", "so", "ne", "vi", "du")]
    rows = []
    for k in range(600):
        text = " ".join(rng.choice(words) + ("%%" if k % 4 == 0 else "") for _ in range(40))
        rows.append((k, text, int(k % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.trained(table.drop("quality"), table.where("doc_id < 400").drop("text"))
    odd = table.select("doc_id", "text").union(spark.createDataFrame(
        [(1000, None), (1001, ""), (1002, "ka " * 200_000)], "doc_id long, text string"))
    score = {r.doc_id: r.score for r in quality.scored(odd, model).collect()}
    assert all((score[k] >= 0.7) == (k % 4 > 0) for k in range(400, 600))
    assert all(0 <= x <= 1 for x in score.values()) and score[1000] == score[1001]
    assert quality.trained(table, table.limit(0)).bias == 0


def test_factorisation_machine_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    text = np.frombuffer(b"one two three two", dtype=np.uint8)
    bucket, value, stats = quality.features(text)
    size = quality.BUCKETS + len(stats)
    model = quality.Model(0.1, rng.normal(size=size) * 0.1, rng.normal(size=(size, 3)) * 0.1,
                          np.zeros(len(stats)), np.full(len(stats), 10.0))
    at, x = [*bucket, *range(quality.BUCKETS, size)], [*value, *(stats / 10)]
    raw = 0.1 + sum(model.weight[i] * v for i, v in zip(at, x, strict=True)) + sum(
        model.factor[at[i]] @ model.factor[at[j]] * x[i] * x[j]
        for i in range(len(at)) for j in range(i))
    assert abs(quality.score(model, text) - 1 / (1 + np.exp(-raw))) < 1e-9


def test_site_lines(spark):
    rows = [(i, f"MENU\nstory {i} of the day\n\nfoot {i % 2}", "a") for i in range(20)]
    rows += [(100 + i, "MENU\nother", "b") for i in range(3)]
    rows += [(200, None, "a"), (201, "", "a"), (202, "MENU", "a"), (203, "MENU\nlone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string") \
        .selectExpr("*", "1 as _row", "2 as _common")
    got = {r.doc_id: r.text for r in site_lines.without_boilerplate(docs).collect()}
    assert got[3] == "story 3 of the day\n" and got[100] == "MENU\nother"
    assert (got[200], got[201], got[202], got[203]) == (None, "", "MENU", "MENU\nlone")
    assert len(got) == len(rows)
    assert site_lines.without_boilerplate(docs.limit(0)).columns == docs.columns


def test_lines_of_small_sites(spark):
    story = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    rows = [(10 * n + k, f"MENU\n{story(10 * n + k, 30)}\nABOUT US", f"site {n}")
            for n in (1, 2, 4) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.without_boilerplate(docs).collect()}
    # A single page can't tell what frames it.
    assert got == {k: text if k == 10 else story(k, 30) for k, text, _ in rows}


def test_rare_frames_go_and_near_copies_keep_their_text(spark):
    rng = random.Random(7)
    story = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [" ".join(story(40)) for _ in range(600)]
    framed = {k: f"HOME\nNEWS AND MORE\n{texts[k]}\nCONTACT" for k in range(12)}
    lines = [story(12) for _ in range(6)]
    copies = {}
    for k in range(12, 37):
        changed = [list(x) for x in lines]
        changed[k % 6][k % 12] = f"x{k}"
        copies[k] = "\n".join(map(" ".join, changed))
    docs = spark.createDataFrame([(k, (framed | copies).get(k, x), "a") for k, x in enumerate(texts)],
                                 "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.without_boilerplate(docs).collect()}
    assert {k: got[k] for k in framed} == {k: texts[k] for k in framed}
    assert {k: got[k] for k in copies} == copies


def test_quality_scores_replace_a_column_of_that_name(spark):
    texts = ["A plain sentence about the sea."] * 10 + ["$$ ## 0x"] * 10
    docs = spark.createDataFrame([(k, "old", x) for k, x in enumerate([*texts, None])],
                                 "doc_id long, score string, text string")
    labels = spark.createDataFrame([(k, int(k < 10)) for k in range(20)], "doc_id long, quality int")
    found = quality.scored(docs, quality.trained(docs, labels))
    assert found.columns == ["doc_id", "text", "score"]
    assert all(0 <= r.score <= 1 for r in found.collect())
