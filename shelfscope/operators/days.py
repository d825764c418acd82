"""Crawl rows summed by product and day.

Reports only need sums, counts and the day's largest rating count, so a
product's day can stand in for its crawl rows.  A crawl row is a day of its
own to begin with (``crawl_days``), and days of the same product and date
merge into one (``merge_days``), in any order and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import normalise_name

SCORES = ["dq_score", "visibility_score", "availability_score", "buyability_score", "pricing_score"]
PRODUCT_DAY = ["client_id", "channel_id", "sku", "crawl_date"]
#: Columns of a product's day besides its key, in order, with the types of a stored history.
DAY_COLUMNS = {
    "crawl_rows": "bigint",
    "units": "bigint",
    "revenue": "decimal(28,2)",
    "price_total": "decimal(28,2)",
    "organic_impressions": "bigint",
    "paid_impressions": "bigint",
    "overall_impressions": "bigint",
    **{f"{s}_{part}": kind for s in SCORES for part, kind in (("total", "decimal(19,2)"), ("rows", "bigint"))},
    "rating_total": "decimal(13,1)",
    "rating_rows": "bigint",
    "ranked_rows": "bigint",
    "ranked_units": "bigint",
    "rating_count": "bigint",
    "availability_rows": "bigint",
    "unavailable_rows": "bigint",
    "sellers": "array<struct<seller: string, held: bigint>>",
}
PRODUCT_DAYS = "client_id int, channel_id int, sku string, crawl_date date, " + ", ".join(f"{c} {t}" for c, t in DAY_COLUMNS.items())


def crawl_days(crawl_rows: DataFrame) -> DataFrame:
    """Each crawl row as a product's day; missing measures count as 0."""
    kinds = {f.name: f.dataType for f in crawl_rows.schema}
    filled = lambda c: F.coalesce(F.col(c), F.lit(0).cast(kinds[c]))
    known = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
    ranked = F.col("bsr_2").isNotNull()
    seller = F.array(F.struct(normalise_name("buybox").alias("seller"), F.lit(1).cast("bigint").alias("held")))
    columns = {
        "crawl_rows": F.lit(1).cast("bigint"),
        "units": filled("upd"),
        "revenue": filled("revenue"),
        "price_total": filled("price"),
        **{c: filled(c) for c in ("organic_impressions", "paid_impressions", "overall_impressions", "rating_count")},
        **{f"{s}_total": filled(s) for s in (*SCORES, "rating")},
        **{f"{s}_rows": known(F.col(s).isNotNull()) for s in (*SCORES, "rating", "availability")},
        "ranked_rows": known(ranked),
        "ranked_units": F.when(ranked, filled("upd")).otherwise(0),
        "unavailable_rows": known(F.col("availability") == "unavailable"),
        "sellers": F.when(F.col("buybox").isNotNull(), seller).otherwise(F.array().cast(DAY_COLUMNS["sellers"])),
    }
    return crawl_rows.select(*PRODUCT_DAY, *[columns[c].alias(c) for c in DAY_COLUMNS])


def _joined(sellers: Column) -> Column:
    """One entry per seller, in order of their names, with all days held."""
    held = lambda name: F.aggregate(
        F.filter(sellers, lambda s: s["seller"] == name), F.lit(0).cast("bigint"), lambda total, s: total + s["held"]
    )
    names = F.array_sort(F.array_distinct(F.transform(sellers, lambda s: s["seller"])))
    return F.transform(names, lambda name: F.struct(name.alias("seller"), held(name).alias("held")))


def merge_days(days: DataFrame) -> DataFrame:
    """One row per product and day: everything added up, but the largest rating count."""
    how = {"rating_count": F.max("rating_count"), "sellers": F.flatten(F.collect_list("sellers"))}
    merged = days.groupBy(*PRODUCT_DAY).agg(*[how.get(c, F.sum(c)).alias(c) for c in DAY_COLUMNS])
    kept = {c: F.col(c).cast(kind) for c, kind in DAY_COLUMNS.items()} | {"sellers": _joined(F.col("sellers"))}
    return merged.select(*PRODUCT_DAY, *[column.alias(c) for c, column in kept.items()])
