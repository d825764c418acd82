"""Licence places against a plain search at every word."""

from __future__ import annotations

import random
import re

from shelfscope.llm import licences, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))


def _texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "é", "the", "nc"]
    noise = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(200)]
    mit = next(notice for label, notice, _ in licences.NOTICES if label == "mit")
    return [
        None, "", "...", "MIT License", "mit-license; MIT\nLICENSE mit licenses", "cc by cc by cc", "gnu general public gnu general public license",
        mit, mit.replace("software", "program", 1), mit.replace("free of charge", "free"), "Ünlicensed mit licensé", "mit license " * 20_000, *noise,
    ]


def test_names_and_notices_match_a_plain_search(spark, tmp_path):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, names string")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_licences(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, row = _words(text or ""), found[i]
        places = [
            (start, label) for name, label in licences.NAMES.items() for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        ]
        starts = [start for start, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")} and 0 <= row.score <= 1
        assert (row.score > 0) == bool(row.labels)
    assert [found[i].labels for i in (7, 8, 9, 10)] == ["mit", "mit", "", ""] and 0.8 <= found[8].score < 1


def test_rows_without_an_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "MIT License"), (1, "MIT License"), (1, "MIT License"), (None, None)], "doc_id long, text string")
    found = licences.find_licences(docs).collect()
    assert sorted(len(r.names) for r in found) == [0, 1, 1, 1]
    assert licences.find_licences(docs.where("false")).count() == 0
