"""The staged pipeline on a small corpus made up for the test, from documents to sequences."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline


def test_all_stages_on_a_small_corpus(spark, scratch_dir):
    rng = random.Random(8)
    common = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    prose = lambda size: " ".join(rng.choice(common) for _ in range(size)).capitalize() + "."
    item = prose(14)
    texts = [prose(rng.randrange(40, 120)) for _ in range(120)]
    texts += [texts[0], texts[1] + " " + prose(2), f"{prose(30)} {item} {prose(30)}"]
    junk = ["$$ ## 0x " * 30 + str(k) for k in range(60)]
    rows = [(k, x, "en", f"site-{k % 3}", len(x)) for k, x in enumerate([*texts, *junk])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, int(k < len(texts)), 0) for k in range(len(rows))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r.doc_id for r in found}
    good = set(range(len(texts)))
    assert kept <= good and len(kept) >= 0.9 * len(good)
    assert len(kept & {0, 120}) == 1 and 122 not in kept
    for r in found:
        assert len(np.frombuffer(r.ids, "<u4")) == r.length <= 4096
    for doc in kept:
        pieces = sorted((r.start, r.length) for r in found if r.doc_id == doc)
        assert sum(n for _, n in pieces) == next(r.doc_tokens for r in found if r.doc_id == doc)
