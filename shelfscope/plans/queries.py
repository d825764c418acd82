"""The report queries as functions of ``(spark, folder)``.

Each function reads the report inputs stored under ``folder`` (one Parquet
file or folder per table, see ``sources.schemas``), checks their schemas,
runs the query for every row of ``report_requests`` and returns the result
as a lazy DataFrame keyed by ``request_id``.  Use ``ReportPipeline`` directly
to run several queries over one shared plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import market
from shelfscope.operators.product import preferred_seller_names as _seller_names
from shelfscope.plans.pipeline import ReportPipeline
from shelfscope.plans.report import brand_report as _brand_report
from shelfscope.plans.report import report_document_cells as _document_cells
from shelfscope.plans.report import report_documents
from shelfscope.sources.tables import load_report_tables, read_table
from shelfscope.storage import new_folder
from shelfscope.streaming.history import read_feed, read_market_history, read_product_history, start_market_history, start_product_history

#: Fixed, so that repeated runs give the same documents.
FIRST_REPORT_AT = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)


def pipeline(spark: SparkSession, folder: str) -> ReportPipeline:
    """A report pipeline over the inputs and requests stored under ``folder``."""
    return ReportPipeline(load_report_tables(spark, folder))


def request_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's client country and the WINDOW, CUR and PREV date ranges."""
    return pipeline(spark, folder).request_periods()

def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's crawl rows of its client and channel over WINDOW, missing measures as 0."""
    return pipeline(spark, folder).daily_metrics()

def category_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of each request's client, channel, country and category."""
    return pipeline(spark, folder).category_catalog()

def brand_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's SKU-to-brand rows on its channel, brands lower-cased and trimmed."""
    return pipeline(spark, folder).brand_map()

def competitor_set(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor pairs of each request's slice in the month of the current period's start."""
    return pipeline(spark, folder).competitor_set()

def branded_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's category catalog rows with the mapped brand attached."""
    return pipeline(spark, folder).branded_catalog()

def sku_day_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The SKU-day facts of all brands in each request's category: the base of every metric."""
    return pipeline(spark, folder).sku_day_facts()

def market_share(spark: SparkSession, folder: str) -> DataFrame:
    """The brand's share of category revenue and units, current and previous period."""
    return pipeline(spark, folder).market_share()

def share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    """The brand's share of paid and organic impressions, current and previous period."""
    return pipeline(spark, folder).share_of_voice()

def top_rivals_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """Rival brands dense-ranked by units over WINDOW, ranks 1 to 3 with ties."""
    return pipeline(spark, folder).top_rivals_by_units()

def top_rivals_by_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Rival brands dense-ranked by overall impressions over WINDOW, ranks 1 to 3."""
    return pipeline(spark, folder).top_rivals_by_impressions()

def category_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units and overall impressions of the whole category."""
    return pipeline(spark, folder).category_daily_totals()

def brand_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units and overall impressions per brand."""
    return pipeline(spark, folder).brand_daily_totals()

def units_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily current-period units of the brand and its unit rivals beside the category total."""
    return pipeline(spark, folder).units_trend()

def impressions_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily current-period impressions of the brand and its impression rivals beside the total."""
    return pipeline(spark, folder).impressions_trend()

def brand_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Unit growth from the previous to the current period of the brand and its unit rivals."""
    return pipeline(spark, folder).brand_growth()

def growth_residual(spark: SparkSession, folder: str) -> DataFrame:
    """The 'others' bar of the growth waterfall."""
    return pipeline(spark, folder).growth_residual()

def brand_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """The growth waterfall rows with the 'others' bar on each."""
    return pipeline(spark, folder).brand_waterfall()

def sku_period_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per own SKU: mean listing scores and impression sums per period."""
    return pipeline(spark, folder).sku_period_scores()

def brand_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The brand's listing scores per period, weighted by organic impressions."""
    return pipeline(spark, folder).brand_scorecard()

def top_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """The three sub-categories where the brand sold most in the current period."""
    return pipeline(spark, folder).top_subcategories()

def subcategory_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Daily current-period units of all brands in each top sub-category."""
    return pipeline(spark, folder).subcategory_daily_units()

def subcategory_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Current-period units of all brands per top sub-category."""
    return pipeline(spark, folder).subcategory_volume()

def subcategory_brand_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Current-period units per brand within each top sub-category."""
    return pipeline(spark, folder).subcategory_brand_volume()

def subcategory_brand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of current-period units within each top sub-category."""
    return pipeline(spark, folder).subcategory_brand_share()

def subcategory_top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Leading brands per top sub-category by rounded share, dense ranks 1 to 5."""
    return pipeline(spark, folder).subcategory_top_brands()

def category_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    """The brand's unit share of the whole category per period."""
    return pipeline(spark, folder).category_volume_share()

def subcategory_share(spark: SparkSession, folder: str) -> DataFrame:
    """The brand's unit share of every sub-category per period."""
    return pipeline(spark, folder).subcategory_share()

def subcategory_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Category share beside each top sub-category's share."""
    return pipeline(spark, folder).subcategory_waterfall()

def subcategory_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The brand scorecard within each top sub-category."""
    return pipeline(spark, folder).subcategory_scorecard()

def sku_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every product of the category numbered by current and by previous-period units."""
    return pipeline(spark, folder).sku_sales_rank()

def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The brand's five best-ranked products with their product links."""
    return pipeline(spark, folder).top_products()

def competitor_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions of each top product and of each listed competitor, per period."""
    return pipeline(spark, folder).competitor_impressions()

def relative_visibility(spark: SparkSession, folder: str) -> DataFrame:
    """Top products' impressions as a percentage of the strongest in their set (organic baseline)."""
    return pipeline(spark, folder).relative_visibility()

def relative_visibility_paid_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """As relative_visibility, with paid impressions against the paid maximum."""
    return pipeline(spark, folder).relative_visibility_paid_baseline()

def buybox_seller_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with a buy-box holder, marked authorised ('a') or not ('u')."""
    return pipeline(spark, folder).buybox_seller_type()

def buybox_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Buy-box days per top product and period, in total and by authorised sellers."""
    return pipeline(spark, folder).buybox_counts()

def price_and_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating over WINDOW and mean price per period of each top product."""
    return pipeline(spark, folder).price_and_rating()

def out_of_stock_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of crawled days a top product was unavailable, per period."""
    return pipeline(spark, folder).out_of_stock_rate()

def review_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """A top product's rating count on the last day and on the day before the current period."""
    return pipeline(spark, folder).review_snapshot()

def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One scorecard row per top product with all product metrics."""
    return pipeline(spark, folder).product_scorecard()

def channel_details(spark: SparkSession, folder: str) -> DataFrame:
    """The id and name of each request's sales channel."""
    return pipeline(spark, folder).channel_details()

def preferred_seller_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised authorised seller names per client."""
    return _seller_names(read_table(spark, folder, "preferred_sellers"))


def brand_reports(
    spark: SparkSession, folder: str, generated_at: dt.datetime | None = None
) -> DataFrame:
    """The JSON report document of every request, without writing it anywhere."""
    when = generated_at or dt.datetime.now(dt.timezone.utc)
    tables = load_report_tables(spark, folder)
    return report_documents(ReportPipeline(tables, store_aggregates=True), when)


def brand_report(spark: SparkSession, folder: str, generated_at: dt.datetime = FIRST_REPORT_AT) -> DataFrame:
    """The report document of the request with the smallest id."""
    tables = load_report_tables(spark, folder)
    first = tables.report_requests.orderBy("request_id").first()
    args = (first[c] for c in ("client_id", "as_of", "period_start", "category", "brand", "channel_id"))
    return _brand_report(tables, *args, generated_at)


def report_document_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The report documents of all requests, with one row per value."""
    return _document_cells(brand_reports(spark, folder))


def brand_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The brand's share of the category's units on each day of the current period."""
    return pipeline(spark, folder).brand_share_trend()


def competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each tracked product's daily price beside those of its listed competitors."""
    return market.competitor_prices(load_report_tables(spark, folder, with_requests=False))


def unauthorised_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers outside the preferred lists that held the buy box of tracked products."""
    return market.unauthorised_sellers(load_report_tables(spark, folder, with_requests=False))


def unreported_products(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled products that no report can count, with the reason."""
    return market.unreported_products(load_report_tables(spark, folder, with_requests=False))


def weekly_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The requests of the weekly report run, written as a table that the batch writer can take."""
    planned = market.weekly_report_requests(load_report_tables(spark, folder, with_requests=False))
    target = new_folder(spark, "weekly")
    planned.write.parquet(f"{target}/report_requests.parquet")
    return read_table(spark, target, "report_requests")


def market_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every client's daily market totals over all history, from the crawl feed read as a stream."""
    out = new_folder(spark, "market-history")
    feed = read_feed(spark, f"{folder}/{{sku_analytics}}.parquet")
    start_market_history(feed, load_report_tables(spark, folder, with_requests=False), out).awaitTermination()
    return read_market_history(spark, out)


def product_day_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's daily sums over all history, from the crawl feed read as a stream."""
    out = new_folder(spark, "product-history")
    start_product_history(read_feed(spark, f"{folder}/{{sku_analytics}}.parquet"), out).awaitTermination()
    return read_product_history(spark, out)
