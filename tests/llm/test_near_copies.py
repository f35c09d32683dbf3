"""Near copies of documents and vectors against comparisons of every pair."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from paddock.llm.graph import components
from paddock.llm.minhash import near_duplicates
from paddock.llm.vectors import linked_vectors


def classes(ids, linked):
    """The smallest id that links lead to, by trying every pair."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a != b and label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_documents_match_every_pair_compared(spark, size):
    rng = random.Random(size)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = ["", None, "one", "One", "ÉCOLE", "école", "a b", " \t\n ", "A  b\n"]
    for _ in range(150):  # a family whose members are 70 to 95 % alike
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += texts[9:30] + [" ".join(f"y{rng.randrange(300)}" for _ in range(n)) for n in range(1, 40)]
    texts.append("long " * 50_000)
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, set_id string")
    sets = {i + 5: shingles(t, size) for i, t in enumerate(texts)}
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0
    want = classes(list(sets), alike)
    got = {r.id: r for r in near_duplicates(docs, size=size).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (r.id == r.component_id) for r in got.values())


def test_documents_without_rows_ids_or_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (2, "a b c"), (2, "a b c")],
                                "doc_id long, text string")
    rows = sorted(near_duplicates(odd).collect(), key=str)
    assert [(r.id, r.component_id, r.kept) for r in rows] == [
        (2, 2, True), (2, 2, True), (None, None, True), (None, None, True)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(40)] + [(7, 7)]
    label = {r.node: r.label for r in
             components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({label[i] for i in range(61)}) == 1
    assert len({label[1000 + i] for i in range(40)}) == 1
    assert label[0] != label[1000]


def test_vectors_match_every_pair_compared(spark):
    rng = random.Random(3)
    rows = []
    for group in range(40):
        centre = [rng.gauss(0, 1) for _ in range(16)]
        for _ in range(1 + group % 7):
            rows.append([x + rng.gauss(0, 0.12) for x in centre])
    rows += [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [1e300] * 16,
             [1e-300] * 16, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i + 1, v) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>")

    def near(a, b):
        x, y = rows[a - 1], rows[b - 1]
        if not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        scale = lambda v: [c / max(map(abs, v), default=1) if any(v) else 0.0 for c in v]
        x, y = scale(x), scale(y)
        size = math.sqrt(sum(c * c for c in x) * sum(c * c for c in y))
        return size > 0 and sum(p * q for p, q in zip(x, y, strict=True)) / size >= 0.95

    ids = range(1, len(rows) + 1)
    got = {r.id: r for r in linked_vectors(table).collect()}
    assert {i: r.n_links for i, r in got.items()} == {
        a: sum(a != b and near(a, b) for b in ids) for a in ids}
    assert {i: r.component_id for i, r in got.items()} == classes(list(ids), near)
    assert linked_vectors(table.limit(0)).count() == 0


def test_vectors_of_a_dense_group_are_found(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    centre, n = unit(rng.normal(size=64)), 12_000
    rows = unit(np.sqrt(0.8) * centre + np.sqrt(0.2) * unit(rng.normal(size=(n, 64))))
    rows[:400] = unit(rows[400:800] + 0.32 * unit(rng.normal(size=(400, 64))))
    near = [(a + k, b) for k in range(0, n, 2000)
            for a, b in zip(*np.nonzero(rows[k:k + 2000] @ rows.T >= 0.95), strict=True) if a + k < b]
    assert len(near) > 200
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(rows)],
                                  "vec_id long, embedding array<double>")
    group = {r.id: r.component_id for r in linked_vectors(table).collect()}
    assert sum(group[a] == group[b] for a, b in near) >= 0.99 * len(near)
