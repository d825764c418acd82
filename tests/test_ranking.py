"""Distributed row numbers equal a brute-force sort, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.ranking import distributed_row_number


def _brute(rows):
    """Number rows per group by (value desc, name asc with None first)."""
    out = {}
    groups = {}
    for g, v, name in rows:
        groups.setdefault(g, []).append((g, v, name))
    for g, items in groups.items():
        items.sort(key=lambda r: (-r[1], r[2] is not None, r[2] or ""))
        for i, r in enumerate(items, 1):
            out[r] = i
    return out


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_matches_brute_force_with_a_hot_group(spark, partitions):
    rnd = random.Random(partitions)
    rows = []
    # one hot group with a third of the rows, many small groups, ties and NULL names
    for i in range(600):
        g = 0 if i % 3 == 0 else rnd.randint(1, 40)
        v = rnd.randint(0, 5)
        rows.append((g, v, None if i == 7 else f"n{i:04d}"))
    df = spark.createDataFrame(rows, "g bigint, v bigint, name string").repartition(5)
    numbered = distributed_row_number(
        df, ["g"], [F.col("v").desc(), F.col("name").asc_nulls_first()], "rn", partitions
    )
    got = {(r.g, r.v, r.name): r.rn for r in numbered.collect()}
    assert got == _brute(rows)


def test_empty_input(spark):
    df = spark.createDataFrame([], "g bigint, v bigint")
    assert distributed_row_number(df, ["g"], [F.col("v").desc()], "rn").count() == 0
