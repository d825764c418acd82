"""Exact rounding of shares and means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shelfscope.functions import exact_mean, pct, weighted_mean, weighted_term


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_pct_rounds_exact_halves_away_from_zero(spark):
    cases = [
        ((23, 160), Decimal("14.38")),  # 14.375: a double would give 14.37
        ((4449996, 1000000000), Decimal("0.44")),  # two-step decimal division gives 0.45
        ((1, 8), Decimal("12.50")),
        ((-1, 8), Decimal("-12.50")),
        ((-23, 160), Decimal("-14.38")),
        ((1, 3), Decimal("33.33")),
        ((2, 3), Decimal("66.67")),
        ((5, 0), Decimal("0.00")),
        ((None, 5), Decimal("0.00")),
        ((5, None), Decimal("0.00")),
    ]
    rows = [(n, d) for (n, d), _ in cases]
    got = spark.createDataFrame(rows, "n bigint, d bigint").select(pct("n", "d").alias("v")).collect()
    assert [r["v"] for r in got] == [want for _, want in cases]


def test_pct_of_money_counts_cents(spark):
    df = spark.createDataFrame([("0.05", "0.40"), ("10.00", "30.00")], "n string, d string")
    df = df.select(F.col("n").cast("decimal(28,2)").alias("n"), F.col("d").cast("decimal(28,2)").alias("d"))
    assert [r["v"] for r in df.select(pct("n", "d", money=True).alias("v")).collect()] == [
        Decimal("12.50"),
        Decimal("33.33"),
    ]


def test_exact_mean_rounds_once(spark):
    df = spark.createDataFrame(
        [("10.01", 2), ("0.00", 0), ("20.25", 2), ("1.00", 3)], "t string, c bigint"
    ).select(F.col("t").cast("decimal(28,2)").alias("t"), "c")
    got = [r["v"] for r in df.select(exact_mean("t", "c", 2, "decimal(15,2)").alias("v")).collect()]
    assert got == [Decimal("5.01"), None, Decimal("10.13"), Decimal("0.33")]


def test_weighted_mean_counts_scoreless_sku_with_full_weight(spark):
    # SKU a: score 80 on one row; SKU b: no score. Equal weights.
    df = spark.createDataFrame(
        [("80.00", 1, 10), (None, 0, 10)], "s string, n bigint, w bigint"
    ).select(F.col("s").cast("decimal(19,2)").alias("s"), "n", "w")
    terms = df.agg(F.sum(weighted_term("s", "n", "w")).alias("t"), F.sum("w").alias("w"))
    assert terms.select(weighted_mean("t", "w").alias("v")).first()["v"] == Decimal("40.00")


def test_weighted_mean_without_weight_is_zero(spark):
    df = spark.createDataFrame([("80.00", 1, 0)], "s string, n bigint, w bigint").select(
        F.col("s").cast("decimal(19,2)").alias("s"), "n", "w"
    )
    terms = df.agg(F.sum(weighted_term("s", "n", "w")).alias("t"), F.sum("w").alias("w"))
    assert terms.select(weighted_mean("t", "w").alias("v")).first()["v"] == Decimal("0.00")
