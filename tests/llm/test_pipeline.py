"""The corpus pipeline from end to end, over a small folder made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone garden window letter morning market bridge winter paper island candle the of and was".split()


def _prose(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=300))


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(11)
    good = [_prose(rng) for _ in range(60)]
    junk = [" ".join(f"BUY!!! $$${rng.randint(1, 99)} ### WIN!!!" for _ in range(40)) for _ in range(40)]
    passage = "seven tall ships left the quiet bay before anyone on shore had woken up"
    # The password is made up.
    special = {200: good[0], 201: _prose(rng) + " " + passage, 202: _prose(rng) + " password = hunter22x"}
    docs = {**dict(enumerate(good)), **{100 + i: t for i, t in enumerate(junk)}, **special}
    folder = f"{scratch}/corpus"
    rows = [(i, t, "en", "web", len(t)) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in docs if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    seen, current = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, folder).cache()
        seen[name] = {r.doc_id: r.text for r in current.collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}

    assert set(seen["quality"]) == {i for i in docs if not 100 <= i < 200}
    assert set(seen["near duplicates"]) == set(seen["quality"]) - {200}
    assert set(seen["decontamination"]) == set(seen["near duplicates"]) - {201}
    assert "hunter22x" not in seen["secrets"][202] and seen["secrets"][0] == good[0]
    assert packed == set(seen["secrets"])
