"""Product section: sales ranks, top products and their scorecard.

Ranks are computed over every product of a request's category; everything
else is computed for the (at most five) top products only, from the SKU
summary, after a semi-join that keeps just those SKUs and their competitors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions import exact_mean, normalise_name, pct
from shelfscope.operators.ranking import range_placed
from shelfscope.operators.scope import SLICE

TOP_PRODUCTS = 5


def _tie_break() -> list[Column]:
    return [
        F.col("sku").asc_nulls_first(),
        F.col("sku_title").asc_nulls_first(),
        F.col("brand").asc_nulls_first(),
    ]


def numbered_products(products: DataFrame) -> DataFrame:
    """The products of each slice with a number, ``product``, that follows the order in which ties are broken.

    Ranks are computed on these numbers, so that no titles are sorted for
    each request.  Store the result: another run may number anew.
    """
    return range_placed(products, SLICE, _tie_break()).withColumnRenamed("_rn_id", "product").drop("_rn_task")


def ranked_products(summary: DataFrame) -> DataFrame:
    """Per signature and product with a ranked row: CUR and PREV units."""
    sums = ("cur_", "prev_", "win_", "review_")
    return summary.where(F.col("win_ranked_rows") > 0).select(
        *[c for c in summary.columns if not c.startswith(sums)],
        F.col("cur_units_ranked").alias("curr_upd"),
        F.col("prev_units_ranked").alias("prev_upd"),
    )


def sku_sales_rank(products: DataFrame) -> DataFrame:
    """Number every product of a signature by CUR units and, separately, by PREV units.

    Largest first; ties by sku, title, brand ascending with NULL first, which
    is the order of ``product`` (``numbered_products``).  A row is a few
    numbers, and both ranks come from one shuffle.
    """
    by = lambda units: F.row_number().over(Window.partitionBy("sig_id").orderBy(F.desc(units), "product"))
    return products.select(
        "sig_id",
        "product",
        "brand",
        F.col("curr_upd").cast("bigint").alias("curr_upd"),
        by("curr_upd").cast("bigint").alias("curr_bsr"),
        by("prev_upd").cast("bigint").alias("prev_bsr"),
    )


def with_names(ranks: DataFrame, products: DataFrame) -> DataFrame:
    """Ranks with the sku, title and brand of their ``product``."""
    return ranks.drop("brand").join(products.select("product", "sku_title", "brand", "sku"), "product")


def domain_prefixes(ctx: DataFrame, domains: DataFrame) -> DataFrame:
    """Per request: product link prefix and whether its domain lookup is ambiguous."""
    dom = domains.groupBy("channel_id", F.lower("country_code").alias("country")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("url_format").alias("url_format")
    )
    return ctx.select("request_id", "channel_id", "country").join(
        dom, ["channel_id", "country"], "left"
    ).select(
        "request_id",
        F.when(F.col("_rows") == 1, F.col("url_format")).alias("url_format"),
        F.coalesce(F.col("_rows") > 1, F.lit(False)).alias("ambiguous_domain"),
    )


def top_products(own_top: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The brand's best products (``leaders.brand_leaders``) with their product links.

    Requests whose channel and country match several domain rows are
    rejected here (no rows) and reported by the input validation.
    """
    return (
        own_top.join(prefixes, "request_id")
        .where(~F.col("ambiguous_domain"))
        .select(
            "request_id",
            "sku_title",
            "brand",
            "sku",
            "curr_bsr",
            "prev_bsr",
            F.concat_ws("", F.col("url_format"), F.col("sku"), F.lit("/")).alias("sku_url"),
        )
    )


def top_sku_counts(top: DataFrame) -> DataFrame:
    """Per request and distinct top sku: how many top-product rows carry it."""
    return top.groupBy("request_id", "sku").agg(F.count(F.lit(1)).alias("top_rows"))


def competitor_impressions(top: DataFrame, pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Impressions of each top product itself and of each listed competitor.

    Every repeat multiplies: top-product rows per sku x listed pairs x facts.
    Targets without facts in the request's category give no row.
    """
    listed = pairs.groupBy("request_id", "asin", "prod_target", "type").agg(
        F.count(F.lit(1)).alias("pair_rows")
    )
    target = totals.select(
        "request_id",
        F.col("sku").alias("prod_target"),
        "cur_organic",
        "prev_organic",
        "cur_paid",
        "prev_paid",
    )
    joined = (
        top_sku_counts(top)
        .join(listed.withColumnRenamed("asin", "sku"), ["request_id", "sku"])
        .join(target, ["request_id", "prod_target"])
    )
    times = F.col("top_rows") * F.col("pair_rows")
    return joined.select(
        "request_id",
        "sku",
        F.col("prod_target").alias("comp_sku"),
        "type",
        (F.col("cur_organic") * times).cast("bigint").alias("curr_org_impr"),
        (F.col("prev_organic") * times).cast("bigint").alias("prev_org_impr"),
        (F.col("cur_paid") * times).cast("bigint").alias("curr_paid_impr"),
        (F.col("prev_paid") * times).cast("bigint").alias("prev_paid_impr"),
    )


def relative_visibility(impressions: DataFrame, paid_baseline: str = "organic") -> DataFrame:
    """A product's own impressions as a percentage of the strongest in its set.

    ``paid_baseline="organic"`` divides paid impressions by the organic
    maxima, which reproduces the established report (values can exceed 100);
    ``"paid"`` divides them by the paid maxima instead.
    """
    if paid_baseline not in ("organic", "paid"):
        raise ValueError("paid_baseline must be 'organic' or 'paid'")
    w = Window.partitionBy("request_id", "sku")
    mc, mp = F.max("curr_org_impr").over(w), F.max("prev_org_impr").over(w)
    if paid_baseline == "paid":
        mcp, mpp = F.max("curr_paid_impr").over(w), F.max("prev_paid_impr").over(w)
    else:
        mcp, mpp = mc, mp
    with_max = impressions.select(
        "*",
        mc.alias("_mc"),
        mp.alias("_mp"),
        mcp.alias("_mcp"),
        mpp.alias("_mpp"),
    )
    return (
        with_max.where(F.col("type") == "S")
        .select(
            "request_id",
            "sku",
            pct("curr_org_impr", "_mc").alias("curr_org_impr"),
            pct("prev_org_impr", "_mp").alias("prev_org_impr"),
            pct("curr_paid_impr", "_mcp").alias("curr_paid_impr"),
            pct("prev_paid_impr", "_mpp").alias("prev_paid_impr"),
        )
        .distinct()
    )


def json_object_keys(text: Column) -> Column:
    """The keys of a text that is exactly one JSON object, else NULL.

    Spark's own function reads the first object and ignores what follows.
    Text that parses both as an array element and as a value is one value;
    only its syntax is checked, so an object may repeat a key.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict), 0)
    value = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "x string", strict)["x"]
    return F.when(element.isNotNull() & value.isNotNull(), F.json_object_keys(text))


def preferred_seller_names(preferred_sellers: DataFrame) -> DataFrame:
    """Distinct normalised seller names per client, from the keys of its JSON lists.

    Rows that are not a JSON object give no keys and contribute nothing.
    """
    keys = preferred_sellers.select(
        "client_id", F.explode(json_object_keys(F.col("seller_details"))).alias("key")
    )
    return keys.select("client_id", normalise_name("key").alias("seller")).distinct()


def buybox_seller_type(facts_with_sellers: DataFrame) -> DataFrame:
    """Each fact with a buy-box holder, 'a' for a preferred seller else 'u'."""
    return facts_with_sellers.where(F.col("buybox").isNotNull()).select(
        "request_id",
        "sku",
        "crawl_date",
        F.when(F.col("bb_authorised"), F.lit("a")).otherwise(F.lit("u")).alias("bb_type"),
    )


def _top_totals(top: DataFrame, totals: DataFrame) -> DataFrame:
    return top_sku_counts(top).join(totals, ["request_id", "sku"], "left")


def buybox_counts(top: DataFrame, totals: DataFrame) -> DataFrame:
    """Buy-box days per top sku and period, in total and by preferred sellers."""
    t = _top_totals(top, totals)

    def times(c: str) -> Column:
        return (F.coalesce(F.col(c), F.lit(0)) * F.col("top_rows")).cast("bigint")

    return t.select(
        "request_id",
        "sku",
        times("cur_bb_authorised").alias("bb_curr_authorized"),
        times("prev_bb_authorised").alias("bb_prev_authorized"),
        times("cur_bb_total").alias("bb_curr_tot"),
        times("prev_bb_total").alias("bb_prev_tot"),
    )


def price_and_rating(top: DataFrame, totals: DataFrame) -> DataFrame:
    """Mean WINDOW rating and mean price per period of each top sku."""
    t = _top_totals(top, totals)
    prev = exact_mean("prev_price_sum", "prev_rows", 2, "decimal(15,2)")
    return t.select(
        "request_id",
        "sku",
        F.coalesce(
            exact_mean("win_rating_sum", "win_rating_n", 1, "decimal(15,1)"),
            F.lit(0).cast("decimal(15,1)"),
        ).alias("rating"),
        F.coalesce(
            exact_mean("cur_price_sum", "cur_rows", 2, "decimal(15,2)"),
            F.lit(0).cast("decimal(15,2)"),
        ).alias("curr_lates_price"),
        # No price before is NULL; a mean that only rounds to 0 is not.
        F.when(F.col("prev_price_sum") != 0, prev).alias("prev_lates_price"),
    )


def out_of_stock_rate(top: DataFrame, totals: DataFrame) -> DataFrame:
    """Share of crawled days marked exactly 'unavailable', per period."""
    t = _top_totals(top, totals)
    return t.select(
        "request_id",
        "sku",
        pct("cur_unavailable", "cur_availability_known").alias("curr_oos"),
        pct("prev_unavailable", "prev_availability_known").alias("prev_oos"),
    )


def review_snapshot(top: DataFrame, totals: DataFrame) -> DataFrame:
    """Rating count on ``as_of`` and on the day before the current period."""
    t = _top_totals(top, totals)
    return t.select(
        "request_id",
        "sku",
        F.col("review_as_of").cast("bigint").alias("latest_review"),
        F.col("review_before_period").cast("bigint").alias("prev_review"),
    )


def product_scorecard(
    top: DataFrame,
    price: DataFrame,
    oos: DataFrame,
    reviews: DataFrame,
    buybox: DataFrame,
    visibility: DataFrame,
) -> DataFrame:
    """One row per top product (and per visibility row) with all product metrics."""
    k = ["request_id", "sku"]
    return (
        top.join(price, k, "left")
        .join(oos, k, "left")
        .join(reviews, k, "left")
        .join(buybox, k, "left")
        .join(visibility, k, "left")
        .select(
            "request_id",
            "sku_title",
            "sku",
            "curr_bsr",
            "prev_bsr",
            "sku_url",
            "rating",
            "curr_lates_price",
            "prev_lates_price",
            "curr_oos",
            "prev_oos",
            "latest_review",
            "prev_review",
            "curr_org_impr",
            "prev_org_impr",
            "curr_paid_impr",
            "prev_paid_impr",
            "bb_curr_authorized",
            "bb_prev_authorized",
            "bb_curr_tot",
            "bb_prev_tot",
        )
    )


def channel_details(ctx: DataFrame, channel_master: DataFrame) -> DataFrame:
    """The requested channel's id and name; unknown channels give no row."""
    ch = channel_master.select(F.col("id").alias("channel_id"), "id", "name")
    return ctx.select("request_id", "channel_id").join(ch, "channel_id").select(
        "request_id", "id", "name"
    )
