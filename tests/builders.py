"""Small hand-built report inputs for edge-case tests.

Every name, SKU and seller below is made up for the tests.  The default
world has one client (1, country 'US'), one channel (1), a product-link
prefix for it, and a request for brand 'acme' in category 'tools' with
as_of 2023-04-30 and period_start 2023-04-24:

    WINDOW 2023-04-02 .. 2023-04-30, CUR 04-24 .. 04-30, PREV 04-17 .. 04-23
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shelfscope.sources.schemas import TABLE_SCHEMAS
from shelfscope.sources.tables import ReportTables, check_schema

AS_OF = dt.date(2023, 4, 30)
PERIOD_START = dt.date(2023, 4, 24)
CUR_DAY = dt.date(2023, 4, 26)
PREV_DAY = dt.date(2023, 4, 20)
EARLY_DAY = dt.date(2023, 4, 5)

FACT_FIELDS = [f.name for f in TABLE_SCHEMAS["sku_analytics"].fields]
_DECIMALS = {
    "dq_score", "visibility_score", "availability_score", "buyability_score",
    "pricing_score", "price", "revenue", "rating",
}


def fact(sku: str, day: dt.date, client_id: int = 1, channel_id: int = 1, **values) -> tuple:
    """One crawl row; measures not given are NULL except ``bsr_2`` (1) and ``upd`` (0)."""
    row = {"client_id": client_id, "channel_id": channel_id, "sku": sku, "crawl_date": day}
    row.setdefault("bsr_2", 1)
    row.setdefault("upd", 0)
    row.update(values)
    return tuple(
        Decimal(str(row[f])) if f in _DECIMALS and row.get(f) is not None else row.get(f)
        for f in FACT_FIELDS
    )


def product(sku: str, brand: str | None, sub_category: str = "Drills", title: str | None = None):
    """A catalog row and a brand-map row of one SKU of client 1, channel 1, in 'Tools'."""
    return (
        (1, 1, "US", sku, title or f"Title {sku}", "Tools", sub_category),
        (1, 1, sku, brand),
    )


def world(
    spark: SparkSession,
    facts: list[tuple],
    products: list[tuple] = (),
    comp: list[tuple] = (),
    clients: list[tuple] = ((1, "US"),),
    channels: list[tuple] = ((1, "Shop A"),),
    domains: list[tuple] = ((1, "us", "https://shop.example/us/dp/"),),
    sellers: list[tuple] = (),
    requests: list[tuple] | None = None,
    extra_catalog: list[tuple] = (),
    extra_map: list[tuple] = (),
) -> ReportTables:
    """ReportTables over the given rows; ``products`` are ``product(...)`` pairs."""

    def frame(name, rows):
        return check_schema(spark.createDataFrame(list(rows), TABLE_SCHEMAS[name]), name)

    catalog = [p[0] for p in products] + list(extra_catalog)
    mapping = [p[1] for p in products] + list(extra_map)
    if requests is None:
        requests = [(1, 1, AS_OF, PERIOD_START, "tools", "acme", 1)]
    return ReportTables(
        sku_analytics=frame("sku_analytics", facts),
        pfm_vcm_master=frame("pfm_vcm_master", catalog),
        client_level_brand_sku_mapping=frame("client_level_brand_sku_mapping", mapping),
        comp_sku_list_month_level=frame("comp_sku_list_month_level", comp),
        client_master=frame("client_master", clients),
        channel_master=frame("channel_master", channels),
        channel_country_domain_mapping=frame("channel_country_domain_mapping", domains),
        preferred_sellers=frame("preferred_sellers", sellers),
        report_requests=frame("report_requests", requests),
    )


def comp_row(asin: str, target: str, kind: str, month: int = 4, country: str = "US") -> tuple:
    return (1, 1, country, 2023, month, asin, target, kind)
