"""Brand section: shares, rivals, daily trends, growth waterfall, scorecard.

All functions read the market cube, its period sums per request or the SKU
summary (``cube`` module) and return one frame keyed by ``request_id``.  Aggregates that must exist for
every request (shares, residual, scorecard) are left-joined from the request
context, because grouping by request drops requests without facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions import pct, weighted_mean, weighted_term
from shelfscope.operators.cube import SCORED, SCORES, catalog_products, sku_summary
from shelfscope.operators.scope import SLICE, fan_out

TOP_RIVALS = 3


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)))


def period_totals(market: DataFrame) -> DataFrame:
    """Per request: own and all-brand revenue, units and impressions per period."""
    aggs = []
    for column in (f"{p}_{m}" for m in ("revenue", "units", "paid", "organic") for p in ("cur", "prev")):
        aggs += [_sum_if(F.col("own"), column).alias(f"own_{column}"), F.sum(column).alias(f"all_{column}")]
    return market.groupBy("request_id").agg(*aggs)


def _per_request(ctx: DataFrame, totals: DataFrame) -> DataFrame:
    return ctx.select("request_id").join(totals, "request_id", "left")


def market_share(ctx: DataFrame, totals: DataFrame) -> DataFrame:
    """Own share of category revenue (value) and units (volume), per period."""
    return _per_request(ctx, totals).select(
        "request_id",
        pct("own_cur_revenue", "all_cur_revenue", money=True).alias("curr_ms_value"),
        pct("own_prev_revenue", "all_prev_revenue", money=True).alias("prev_ms_value"),
        pct("own_cur_units", "all_cur_units").alias("curr_ms_vol"),
        pct("own_prev_units", "all_prev_units").alias("prev_ms_vol"),
    )


def share_of_voice(ctx: DataFrame, totals: DataFrame) -> DataFrame:
    """Own share of paid and organic search impressions, per period."""
    return _per_request(ctx, totals).select(
        "request_id",
        pct("own_cur_paid", "all_cur_paid").alias("curr_paid_sov"),
        pct("own_cur_organic", "all_cur_organic").alias("curr_org_sov"),
        pct("own_prev_paid", "all_prev_paid").alias("prev_paid_sov"),
        pct("own_prev_organic", "all_prev_organic").alias("prev_org_sov"),
    )


def category_volume_share(ctx: DataFrame, totals: DataFrame) -> DataFrame:
    """Own unit share of the whole category per period (the waterfall's start)."""
    return _per_request(ctx, totals).select(
        "request_id",
        pct("own_cur_units", "all_cur_units").alias("cat_curr_value"),
        pct("own_prev_units", "all_prev_units").alias("cat_prev_value"),
    )


def top_rivals(market: DataFrame, measure: str, k: int = TOP_RIVALS) -> DataFrame:
    """Other brands dense-ranked by ``measure`` over the whole WINDOW, ranks 1..k.

    Brands per request are bounded by the brand catalogue, so the ranking
    window holds one small group per request.
    """
    totals = (
        market.where(F.col("brand").isNotNull() & (F.col("brand") != F.col("req_brand")))
        .groupBy("request_id", "brand")
        .agg(F.sum(f"win_{measure}").alias("total"))
    )
    w = Window.partitionBy("request_id").orderBy(F.col("total").desc())
    return (
        totals.withColumn("ranks", F.dense_rank().over(w).cast("bigint"))
        .where(F.col("ranks") <= k)
        .select("request_id", "brand", "ranks")
    )


def brand_days(ctx: DataFrame, cube: DataFrame) -> DataFrame:
    """Per request, day and brand: units and overall impressions (internal form)."""
    daily = cube.groupBy(*SLICE, "crawl_date", "brand").agg(
        F.sum("units").alias("day_upd"), F.sum("overall").alias("day_impressions")
    )
    return fan_out(ctx, daily, keep=["req_category"]).drop(*SLICE)


def brand_daily_totals(days: DataFrame) -> DataFrame:
    return days.select("request_id", "crawl_date", "brand", "day_upd", "day_impressions")


def category_daily_totals(ctx: DataFrame, cube: DataFrame) -> DataFrame:
    """Per request and day: units and overall impressions of all brands."""
    daily = cube.groupBy(*SLICE, "crawl_date").agg(
        F.sum("units").alias("total_units"), F.sum("overall").alias("total_impressions")
    )
    return fan_out(ctx, daily).select("request_id", "crawl_date", "total_units", "total_impressions")


def _listed(days: DataFrame, rivals: DataFrame) -> DataFrame:
    """Brand-day rows of the requested brand (exact spelling) and of the rivals."""
    flagged = days.join(
        rivals.select("request_id", "brand", F.lit(True).alias("is_rival")),
        ["request_id", "brand"],
        "left",
    )
    return flagged.where(F.col("is_rival").isNotNull() | (F.col("brand") == F.col("req_brand")))


def units_trend(days: DataFrame, daily: DataFrame, unit_rivals: DataFrame) -> DataFrame:
    """CUR daily units of the brand and its unit rivals beside the category total."""
    return (
        _listed(days.where("is_cur"), unit_rivals)
        .join(daily, ["request_id", "crawl_date"])
        .select("request_id", "crawl_date", "brand", "day_upd", "total_units")
    )


def brand_share_trend(days: DataFrame) -> DataFrame:
    """Per CUR day with facts: the brand's share of the category's units, 0 without own facts."""
    own_units = _sum_if(F.col("brand") == F.col("req_brand"), "day_upd")
    daily = days.where("is_cur").groupBy("request_id", "crawl_date").agg(
        F.coalesce(own_units, F.lit(0)).alias("day_upd"), F.sum("day_upd").alias("total_units")
    )
    return daily.withColumn("unit_share", pct("day_upd", "total_units"))


def impressions_trend(days: DataFrame, daily: DataFrame, impression_rivals: DataFrame) -> DataFrame:
    """CUR daily impressions of the brand and its impression rivals beside the total."""
    return (
        _listed(days.where("is_cur"), impression_rivals)
        .join(daily, ["request_id", "crawl_date"])
        .select("request_id", "crawl_date", "brand", "day_impressions", "total_impressions")
    )


def brand_growth(days: DataFrame, unit_rivals: DataFrame) -> DataFrame:
    """Unit growth from PREV to CUR for the brand and its unit rivals.

    ``brand_change`` is 0 when the brand has no CUR day, no PREV day or no
    PREV units; CUR days summing to 0 against PREV units give -100.
    """
    g = _listed(days, unit_rivals).groupBy("request_id", "req_category", "brand").agg(
        F.coalesce(F.sum(F.when(F.col("is_cur"), F.col("day_upd"))), F.lit(0)).alias("current_upd"),
        F.coalesce(F.sum(F.when(F.col("is_prev"), F.col("day_upd"))), F.lit(0)).alias("prev_upd"),
        F.sum(F.when(F.col("is_cur"), 1).otherwise(0)).alias("cur_days"),
        F.sum(F.when(F.col("is_prev"), 1).otherwise(0)).alias("prev_days"),
    )
    change = F.when(
        (F.col("cur_days") == 0) | (F.col("prev_days") == 0),
        F.lit(0).cast("decimal(15,2)"),
    ).otherwise(pct(F.col("current_upd") - F.col("prev_upd"), F.col("prev_upd")))
    return g.select(
        "request_id",
        F.col("req_category").alias("category"),
        "brand",
        F.col("current_upd").cast("bigint").alias("current_upd"),
        F.col("prev_upd").cast("bigint").alias("prev_upd"),
        change.alias("brand_change"),
    )


def growth_residual(ctx: DataFrame, growth: DataFrame) -> DataFrame:
    """The 'others' bar: 0 minus the listed brands' growth; NULL without any."""
    sums = growth.groupBy("request_id").agg(F.sum("brand_change").alias("listed"))
    return (
        ctx.select("request_id", F.col("req_category").alias("category"))
        .join(sums, "request_id", "left")
        .select(
            "request_id",
            "category",
            F.lit("others").alias("brand"),
            (F.lit(0) - F.col("listed")).cast("decimal(15,2)").alias("ms_others"),
        )
    )


def brand_waterfall(growth: DataFrame, residual: DataFrame) -> DataFrame:
    """Growth rows with the residual bar repeated on each."""
    return growth.join(residual.select("request_id", "ms_others"), "request_id").select(
        "request_id",
        F.lit(100).alias("cat_curr_value"),
        F.lit(100).alias("cat_prev_value"),
        "brand",
        "brand_change",
        F.lit("others").alias("other_brands"),
        "ms_others",
    )


def own_sku_scores(
    ctx: DataFrame, days: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Sums of scores and impressions per request, sku and sub-category of the request's own brand.

    Only products of a requested brand are summed.  ``days`` are
    ``scope.product_days``, ``catalog`` is a ``scope.slice_catalog``.
    """
    own = ctx.withColumn("brand", F.col("req_brand"))
    keys = [*SLICE, "brand"]
    products = catalog_products(catalog.join(own.select(*keys).distinct(), keys, "left_semi"), ["brand", "sub_category"])
    return sku_summary(own, days, products, SCORED, keys).withColumnRenamed("sig_id", "request_id")


# Output names of the per-SKU means, in the order the columns are listed.
_MEAN_NAMES = {
    "dq_score": "avg_dq",
    "visibility_score": "avg_visibility_score",
    "availability_score": "avg_availability_score",
    "buyability_score": "avg_buyability_score",
    "pricing_score": "avg_pricing_score",
}


def sku_period_scores(scores: DataFrame) -> DataFrame:
    """Per own SKU and sub-category: mean scores and impression sums per period."""

    def mean(p: str, s: str) -> Column:
        m = F.col(f"{p}_sum_{s}").cast("double") / F.col(f"{p}_n_{s}")
        return F.when(F.col(f"{p}_n_{s}") > 0, m).otherwise(F.lit(0.0))

    def named(p: str, s: str) -> Column:
        prefix = "curr" if p == "cur" else "prev"
        return mean(p, s).alias(f"{prefix}_{_MEAN_NAMES[s]}")

    return scores.select(
        "request_id",
        "sku",
        "sub_category",
        named("cur", "dq_score"),
        named("prev", "dq_score"),
        F.col("cur_organic").cast("bigint").alias("curr_avg_org_impr"),
        F.col("prev_organic").cast("bigint").alias("prev_avg_org_impr"),
        F.col("cur_paid").cast("bigint").alias("curr_avg_paid_impr"),
        F.col("prev_paid").cast("bigint").alias("prev_avg_paid_impr"),
        *[named(p, s) for s in SCORES[1:] for p in ("cur", "prev")],
    )


# Scorecard columns: (output name, period, score).
SCORECARD = [
    ("curr_dq_score", "cur", "dq_score"),
    ("prev_dq", "prev", "dq_score"),
    ("curr_visibility_score", "cur", "visibility_score"),
    ("prev_visibility_score", "prev", "visibility_score"),
    ("curr_availability", "cur", "availability_score"),
    ("prev_availability", "prev", "availability_score"),
    ("curr_buyability", "cur", "buyability_score"),
    ("prev_buyability", "prev", "buyability_score"),
    ("curr_pricing", "cur", "pricing_score"),
    ("prev_pricing", "prev", "pricing_score"),
]


def scorecard_terms(scores: DataFrame) -> DataFrame:
    """Per request and sub-category: sums of weighted-mean terms and weights (organic impressions weigh)."""
    aggs = [F.sum(f"{p}_organic").alias(f"w_{p}") for p in ("cur", "prev")]
    for name, p, s in SCORECARD:
        aggs.append(
            F.sum(weighted_term(f"{p}_sum_{s}", f"{p}_n_{s}", f"{p}_organic")).alias(f"t_{name}")
        )
    return scores.groupBy("request_id", "sub_category").agg(*aggs)


def scorecard_columns() -> list[Column]:
    return [weighted_mean(f"t_{name}", f"w_{p}").alias(name) for name, p, _ in SCORECARD]


def brand_scorecard(ctx: DataFrame, subcategory_terms: DataFrame) -> DataFrame:
    """Own listing scores per period, weighted by each SKU's organic impressions."""
    sums = [F.sum(c).alias(c) for c in subcategory_terms.columns if c not in ("request_id", "sub_category")]
    terms = subcategory_terms.groupBy("request_id").agg(*sums)
    return (
        ctx.select("request_id")
        .join(terms, "request_id", "left")
        .select("request_id", *scorecard_columns())
    )
