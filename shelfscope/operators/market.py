"""Views of the whole market, for every client and day rather than per report request.

They share the facts of the reports: a crawl row counts once for every
catalog row of its client, channel and SKU in the client's country, times
every brand row of that SKU.  Here those repeats are counted per SKU first
(``client_catalog``) and multiplied in, so crawl rows are summed before they
meet the catalog and are never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import normalise_name
from shelfscope.operators.product import preferred_seller_names
from shelfscope.operators.ranking import distributed_row_number
from shelfscope.sources.tables import ReportTables

PRODUCT = ["client_id", "channel_id", "sku"]
MARKET = ["client_id", "channel_id", "crawl_date", "category", "sub_category", "brand"]
MEASURES = ["units", "revenue", "organic_impressions", "paid_impressions", "overall_impressions"]
MONEY_SUM = "decimal(28,2)"


def _client_countries(client_master: DataFrame) -> DataFrame:
    return client_master.select(
        F.col("id").alias("client_id"), F.lower("country").alias("country")
    ).distinct()


def client_catalog(tables: ReportTables) -> DataFrame:
    """Each client's products with category, sub-category and brand.

    ``copies`` tells how often a crawl row of the product counts under them:
    matching catalog rows times brand rows.
    """
    catalog = (
        tables.pfm_vcm_master.withColumn("country", F.lower("country_code"))
        .join(_client_countries(tables.client_master), ["client_id", "country"], "left_semi")
        .groupBy(
            "client_id",
            "channel_id",
            F.col("channel_sku_id").alias("sku"),
            F.lower("category").alias("category"),
            "sub_category",
        )
        .agg(F.count(F.lit(1)).alias("catalog_rows"))
    )
    brands = tables.client_level_brand_sku_mapping.groupBy(
        "client_id",
        "channel_id",
        F.col("channel_sku_id").alias("sku"),
        normalise_name("brand").alias("brand"),
    ).agg(F.count(F.lit(1)).alias("brand_rows"))
    return catalog.join(brands, PRODUCT).select(
        *PRODUCT,
        "category",
        "sub_category",
        "brand",
        (F.col("catalog_rows") * F.col("brand_rows")).alias("copies"),
    )


def market_totals(crawl_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily totals of ``crawl_rows`` by client, channel, category, sub-category and brand.

    ``catalog`` is a ``client_catalog``.  Missing measures count as 0, and
    NULL sub-categories and brands are groups of their own.
    """
    source = {"units": "upd"}
    daily = crawl_rows.groupBy(*PRODUCT, "crawl_date").agg(
        *[F.coalesce(F.sum(source.get(m, m)), F.lit(0)).alias(m) for m in MEASURES]
    )
    counted = daily.join(catalog, PRODUCT).groupBy(*MARKET).agg(
        *[F.sum(F.col(m) * F.col("copies")).alias(m) for m in MEASURES]
    )
    return counted.withColumn("revenue", F.col("revenue").cast(MONEY_SUM))


def unreported_products(tables: ReportTables) -> DataFrame:
    """Crawled products that no report can count, and why.

    ``reason`` is the first that holds: the client is unknown, the product is
    not in its catalog, it is there for another country only, or it has no
    brand row.  Units and revenue are what market shares miss.
    """
    crawled = tables.sku_analytics.groupBy(*PRODUCT).agg(
        F.min("crawl_date").alias("first_day"),
        F.max("crawl_date").alias("last_day"),
        F.coalesce(F.sum("upd"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    countries = _client_countries(tables.client_master)
    known = countries.select("client_id", F.lit(True).alias("known")).distinct()
    listed = (
        tables.pfm_vcm_master.withColumn("country", F.lower("country_code"))
        .join(countries.withColumn("at_home", F.lit(True)), ["client_id", "country"], "left")
        .groupBy("client_id", "channel_id", F.col("channel_sku_id").alias("sku"))
        .agg(F.coalesce(F.bool_or("at_home"), F.lit(False)).alias("at_home"))
    )
    branded = tables.client_level_brand_sku_mapping.select(
        "client_id", "channel_id", F.col("channel_sku_id").alias("sku"), F.lit(True).alias("branded")
    ).distinct()
    reason = (
        F.when(F.col("known").isNull(), "unknown_client")
        .when(F.col("at_home").isNull(), "not_in_catalog")
        .when(~F.col("at_home"), "other_country")
        .when(F.col("branded").isNull(), "no_brand_row")
    )
    return (
        crawled.join(known, "client_id", "left")
        .join(listed, PRODUCT, "left")
        .join(branded, PRODUCT, "left")
        .select(*PRODUCT, reason.alias("reason"), "first_day", "last_day", "units", "revenue")
        .where(F.col("reason").isNotNull())
    )


def tracked_products(comp_list: DataFrame) -> DataFrame:
    """Products that a client compares with competitors, in any month and country."""
    return comp_list.select("client_id", "channel_id", F.col("asin").alias("sku")).distinct()


def unauthorised_sellers(tables: ReportTables) -> DataFrame:
    """Sellers outside a client's preferred list that held the buy box of its tracked products.

    Days are counted once per product, however many crawl rows they have;
    revenue sums every row.  Counts are built up product by product, so a
    busy seller never becomes one task's work.
    """
    held = (
        tables.sku_analytics.where(F.col("buybox").isNotNull())
        .select(*PRODUCT, "crawl_date", normalise_name("buybox").alias("seller"), "revenue")
        .join(tracked_products(tables.comp_sku_list_month_level), PRODUCT, "left_semi")
        .join(preferred_seller_names(tables.preferred_sellers), ["client_id", "seller"], "left_anti")
    )
    by_day = held.groupBy(*PRODUCT, "seller", "crawl_date").agg(F.sum("revenue").alias("revenue"))
    by_product = by_day.groupBy(*PRODUCT, "seller").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("crawl_date").alias("first_day"),
        F.max("crawl_date").alias("last_day"),
        F.sum("revenue").alias("revenue"),
    )
    return by_product.groupBy("client_id", "channel_id", "seller").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("days").alias("product_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def competitor_prices(tables: ReportTables) -> DataFrame:
    """Each tracked product's daily price beside those of its competitors of that month.

    A price is the day's lowest above 0.  Days on which the product or all of
    its competitors have no price are left out.
    """
    prices = (
        tables.sku_analytics.where(F.col("price") > 0)
        .groupBy(*PRODUCT, "crawl_date")
        .agg(F.min("price").alias("price"))
    )
    pairs = (
        tables.comp_sku_list_month_level.where("type != 'S' AND asin != prod_target")
        .withColumn("country", F.lower("country_code"))
        .join(_client_countries(tables.client_master), ["client_id", "country"], "left_semi")
        .select(
            "client_id", "channel_id", "year", "month", F.col("asin").alias("sku"), F.col("prod_target").alias("rival")
        )
        .distinct()
    )
    own = prices.withColumn("year", F.year("crawl_date")).withColumn("month", F.month("crawl_date"))
    rivals = prices.withColumnsRenamed({"sku": "rival", "price": "rival_price"})
    return (
        own.join(pairs, [*PRODUCT, "year", "month"])
        .join(rivals, ["client_id", "channel_id", "rival", "crawl_date"])
        .groupBy(*PRODUCT, "crawl_date", "price")
        .agg(
            F.min("rival_price").alias("lowest_rival_price"),
            F.count(F.lit(1)).alias("rivals"),
            F.count_if(F.col("rival_price") < F.col("price")).alias("cheaper_rivals"),
        )
    )


def weekly_report_requests(tables: ReportTables) -> DataFrame:
    """One report request per category and brand of a client's tracked products.

    The current period is the latest crawled week of the client's channel.
    Requests are numbered in the order of their arguments, so unchanged
    tables give every request the same id again.
    """
    crawled = tables.sku_analytics.select(*PRODUCT, "crawl_date")
    latest = crawled.groupBy("client_id", "channel_id").agg(F.max("crawl_date").alias("as_of"))
    seen = (
        crawled.groupBy(*PRODUCT)
        .agg(F.max("crawl_date").alias("last_day"))
        .join(tracked_products(tables.comp_sku_list_month_level), PRODUCT, "left_semi")
        .join(latest, ["client_id", "channel_id"])
        .withColumn("period_start", F.date_sub("as_of", 6))
        .where(F.col("last_day") >= F.col("period_start"))
    )
    orders = (
        seen.join(client_catalog(tables).where("category IS NOT NULL AND brand IS NOT NULL"), PRODUCT)
        .select("client_id", "as_of", "period_start", "category", "brand", "channel_id")
        .distinct()
    )
    by_arguments = [F.col(c) for c in ("client_id", "channel_id", "category", "brand")]
    return distributed_row_number(orders, [], by_arguments, "request_id").select("request_id", *orders.columns)
