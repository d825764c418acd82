"""Sub-category section: the brand's top sub-categories and who leads them.

Sub-categories are compared exactly as stored.  A NULL sub-category is a
group of its own wherever facts are grouped, but never matches a top
sub-category in later steps (equi-joins drop NULL keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions import pct
from shelfscope.operators.brand import scorecard_columns
from shelfscope.operators.scope import SLICE, fan_out

TOP_SUBCATEGORIES = 3
TOP_BRANDS = 5


def subcategory_totals(market: DataFrame) -> DataFrame:
    """Per request and sub-category: own and all-brand units per period."""
    own = F.col("own")
    return market.groupBy("request_id", "sub_category").agg(
        F.sum(F.when(own, F.col("cur_units"))).alias("own_cur"),
        F.sum("cur_units").alias("all_cur"),
        F.sum(F.when(own, F.col("prev_units"))).alias("own_prev"),
        F.sum("prev_units").alias("all_prev"),
    )


def top_subcategories(totals: DataFrame, k: int = TOP_SUBCATEGORIES) -> DataFrame:
    """The k sub-categories with most own CUR units; ties by name, NULL last.

    The row-number filter plans as a per-partition group limit before the
    shuffle, and sub-categories per request are bounded by the catalog.
    """
    scored = totals.select(
        "request_id",
        "sub_category",
        F.coalesce("own_cur", F.lit(0)).cast("bigint").alias("curr_vol"),
        pct("own_cur", "all_cur").alias("curr_ms_share"),
        pct("own_prev", "all_prev").alias("prev_ms_share"),
        F.coalesce("all_cur", F.lit(0)).cast("bigint").alias("total_subcat_upd"),
    )
    w = Window.partitionBy("request_id").orderBy(
        F.col("curr_vol").desc(), F.col("sub_category").asc_nulls_last()
    )
    return scored.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def _in_top(rows: DataFrame, top: DataFrame) -> DataFrame:
    return rows.join(
        top.where(F.col("sub_category").isNotNull()).select("request_id", "sub_category"),
        ["request_id", "sub_category"],
        "left_semi",
    )


def subcategory_daily_units(ctx: DataFrame, cube: DataFrame, top: DataFrame) -> DataFrame:
    """CUR daily units of all brands in each top sub-category."""
    daily = cube.groupBy(*SLICE, "crawl_date", "sub_category").agg(F.sum("units").alias("day_upd"))
    return _in_top(fan_out(ctx, daily).where("is_cur"), top).select(
        "request_id", "crawl_date", "sub_category", "day_upd"
    )


def subcategory_volume(daily_units: DataFrame) -> DataFrame:
    """CUR units of all brands per top sub-category."""
    return daily_units.groupBy("request_id", "sub_category").agg(
        F.sum("day_upd").alias("sub_cat_vol")
    )


def subcategory_brand_volume(market: DataFrame, top: DataFrame) -> DataFrame:
    """CUR units per brand within each top sub-category (NULL brand included)."""
    return _in_top(market.where("cur_days > 0"), top).select(
        "request_id", "brand", "sub_category", F.col("cur_units").alias("brand_vol")
    )


def subcategory_brand_share(brand_volume: DataFrame, volume: DataFrame) -> DataFrame:
    """Each brand's share of CUR units within its top sub-category."""
    return brand_volume.join(volume, ["request_id", "sub_category"]).select(
        "request_id",
        "brand",
        "sub_category",
        pct("brand_vol", "sub_cat_vol").alias("sub_cat_brand_percent"),
    )


def subcategory_top_brands(share: DataFrame, k: int = TOP_BRANDS) -> DataFrame:
    """Brands dense-ranked by rounded share within each sub-category, ranks 1..k."""
    w = Window.partitionBy("request_id", "sub_category").orderBy(
        F.col("sub_cat_brand_percent").desc()
    )
    return (
        share.withColumn("brand_rank", F.dense_rank().over(w).cast("bigint"))
        .where(F.col("brand_rank") <= k)
        .select("request_id", "brand", "sub_category", "sub_cat_brand_percent", "brand_rank")
    )


def subcategory_share(totals: DataFrame) -> DataFrame:
    """Own unit share of every sub-category per period."""
    return totals.select(
        "request_id",
        "sub_category",
        pct("own_cur", "all_cur").alias("subcat_curr_value"),
        pct("own_prev", "all_prev").alias("subcat_prev_value"),
    )


def subcategory_waterfall(
    share: DataFrame, volume: DataFrame, category_share: DataFrame
) -> DataFrame:
    """Category share beside each top sub-category's share (CUR facts required)."""
    return (
        share.join(volume.select("request_id", "sub_category"), ["request_id", "sub_category"], "left_semi")
        .join(category_share, "request_id")
        .select(
            "request_id",
            "cat_curr_value",
            "cat_prev_value",
            "sub_category",
            "subcat_curr_value",
            "subcat_prev_value",
        )
    )


def subcategory_scorecard(terms: DataFrame, top: DataFrame) -> DataFrame:
    """The brand scorecard within each top sub-category holding own SKUs."""
    terms = _in_top(terms, top)
    return terms.select("request_id", "sub_category", *scorecard_columns())
