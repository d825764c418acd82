"""Keep daily sums of all history up to date from the crawl feed.

*Market history* has every client's daily totals by category, sub-category
and brand.  *Product history* has every product's days, which reports can read
in place of raw crawl rows (``ReportTables.product_days``).  Both add the crawl
rows that a stream has not delivered yet to a stored table (``store``), where
no row is lost or counted twice after a stop and a late row is added under
its own day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators.days import PRODUCT_DAYS, crawl_days, merge_days
from shelfscope.operators.market import MARKET, MEASURES, MONEY_SUM, client_catalog, market_totals
from shelfscope.sources.schemas import SKU_ANALYTICS
from shelfscope.sources.tables import ReportTables
from shelfscope.streaming.store import SummedHistory, by_day

MARKET_DAYS = (
    "client_id int, channel_id int, crawl_date date, category string, sub_category string, brand string, "
    "units bigint, revenue decimal(28,2), organic_impressions bigint, paid_impressions bigint, overall_impressions bigint"
)


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The crawl feed under ``path`` (a glob of files or folders) as a stream."""
    reader = spark.readStream.schema(SKU_ANALYTICS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _merge_totals(totals: DataFrame) -> DataFrame:
    merged = totals.groupBy(*MARKET).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return merged.withColumn("revenue", F.col("revenue").cast(MONEY_SUM))


def _market_store(spark: SparkSession, out_dir: str) -> SummedHistory:
    return SummedHistory(spark, out_dir, MARKET_DAYS, _merge_totals)


def _product_store(spark: SparkSession, out_dir: str) -> SummedHistory:
    return SummedHistory(spark, out_dir, PRODUCT_DAYS, merge_days)


def _start(feed: DataFrame, store: SummedHistory, summed: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Add everything that ``feed`` has not delivered yet to ``store``, then stop."""
    writer = feed.writeStream.foreachBatch(lambda batch, batch_id: store.add(summed(batch), batch_id))
    return writer.option("checkpointLocation", f"{store.out_dir}/checkpoint").trigger(availableNow=True).start()


def _days_of(crawl_rows: DataFrame) -> DataFrame:
    """The products' days of ``crawl_rows``, which are shuffled once, before they get the columns of days."""
    return merge_days(crawl_days(by_day(crawl_rows)))


def start_market_history(feed: DataFrame, tables: ReportTables, out_dir: str) -> StreamingQuery:
    """Add all crawl rows that ``feed`` has not delivered yet to the market totals in ``out_dir``, then stop."""
    return _start(feed, _market_store(feed.sparkSession, out_dir), lambda rows: by_day(market_totals(rows, client_catalog(tables))))


def start_product_history(feed: DataFrame, out_dir: str) -> StreamingQuery:
    """Add all crawl rows that ``feed`` has not delivered yet to the products' days in ``out_dir``, then stop."""
    return _start(feed, _product_store(feed.sparkSession, out_dir), _days_of)


def read_market_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The market totals, one row per day and market."""
    return _market_store(spark, out_dir).read()


def read_product_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The products' days, one row per product and day."""
    return _product_store(spark, out_dir).read()
