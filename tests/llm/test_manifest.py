"""Manifest proofs against hash trees that are built in one list."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(level: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The topmost digest and, per leaf, the siblings (before, after) of each level up."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // arity * arity
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + arity])))
        at = [i // arity for i in at]
        level = [_hash(*level[i : i + arity]) for i in range(0, len(level), arity)]
    return level[0], paths


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_match_a_plain_tree(monkeypatch, spark, arity):
    monkeypatch.setattr(manifest, "BUNDLE", 8)
    sizes = {None: 3, "": 1, "de": 70, "en": 33, "é": 8, "z": 9}
    rows = [(part, key, _hash(str(part), str(key)), _hash("changed") if key % 5 == 4 else None) for part, n in sizes.items() for key in range(n)]
    table = spark.createDataFrame(rows, "part string, key long, leaf string, other string").repartition(5)
    found = {(r.leaf): r for r in manifest.prove_rows(table.withColumn("present", F.coalesce("other", "leaf")), arity).collect()}
    assert len(found) == len(rows)

    trees = {part: plain_tree([leaf for p, _, leaf, _ in rows if p == part], arity) for part in sizes}
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    root, above = plain_tree([trees[p][0] for p in parts], arity)
    for part, key, leaf, other in rows:
        row = found[leaf]
        path = trees[part][1][key] + above[parts.index(part)]
        assert (row.key, row.subroot, row.root) == (key, trees[part][0], root)
        assert [tuple(step) for step in row.path] == path
        folded = other or leaf
        for before, after in path:
            folded = _hash(before, folded, after)
        assert row.folded_root == folded and row.verified == (other is None)


def test_one_row_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(None, None, "a", "a")] * 5, "part string, key long, leaf string, present string")
    found = manifest.prove_rows(table).collect()
    assert len(found) == 5 and all(r.verified for r in found) and {r.root for r in found} == {plain_tree(["a"] * 5, 2)[0]}
    assert [(r.root, r.path, r.verified) for r in manifest.prove_rows(table.limit(1)).collect()] == [("a", [], True)]
    assert manifest.prove_rows(table.where("false")).count() == 0


def test_digests_of_rows_keep_nulls_and_empty_texts_apart(spark):
    table = spark.createDataFrame([(None, "été", ""), (12, "", None)], "n long, a string, b string")
    digests = [r[0] for r in table.select(manifest.row_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert digests == [_hash("-", "5:été", "0:"), _hash("2:12", "0:", "-")]
    assert table.select(manifest.proof_digest(F.array().cast("array<struct<before: string, after: string>>"))).first()[0] == _hash()
