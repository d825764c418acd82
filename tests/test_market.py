"""Hand-worked cases of the market-wide views, on small made-up inputs."""

from __future__ import annotations

import os
from decimal import Decimal

from shelfscope.operators import market
from shelfscope.plans.pipeline import ReportPipeline
from shelfscope.streaming.history import read_feed, read_market_history, start_market_history
from tests.builders import CUR_DAY, EARLY_DAY, PREV_DAY, comp_row, fact, product, world

D = Decimal


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_totals_multiply_by_catalog_and_brand_rows(spark):
    twice = product("A", " Acme ")
    t = world(
        spark,
        [fact("A", CUR_DAY, upd=3, revenue=1.5), fact("A", CUR_DAY, upd=None), fact("B", CUR_DAY, upd=9)],
        [twice, twice],
    )
    got = market.market_totals(t.sku_analytics, market.client_catalog(t))
    assert rows(got) == [(1, 1, CUR_DAY, "tools", "Drills", "acme", 12, D("6.00"), 0, 0, 0)]


def test_each_unreported_product_has_its_first_reason(spark):
    t = world(
        spark,
        [
            fact("ok", CUR_DAY, upd=1),
            fact("nobrand", CUR_DAY, upd=2),
            fact("nobrand", PREV_DAY, upd=None),
            fact("abroad", CUR_DAY, upd=4),
            fact("unlisted", CUR_DAY, revenue=2.5),
            fact("ok", CUR_DAY, client_id=7),
        ],
        [product("ok", None)],
        extra_catalog=[
            (1, 1, "us", "nobrand", None, "Tools", None),
            (1, 1, "DE", "abroad", None, "Tools", None),
        ],
    )
    got = {(r.client_id, r.sku): (r.reason, r.first_day, r.units, r.revenue) for r in market.unreported_products(t).collect()}
    assert got == {
        (1, "nobrand"): ("no_brand_row", PREV_DAY, 2, D("0.00")),
        (1, "abroad"): ("other_country", CUR_DAY, 4, D("0.00")),
        (1, "unlisted"): ("not_in_catalog", CUR_DAY, 0, D("2.50")),
        (7, "ok"): ("unknown_client", CUR_DAY, 0, D("0.00")),
    }


def test_seller_days_count_once_per_product(spark):
    t = world(
        spark,
        [
            fact("A", CUR_DAY, buybox=" Rogue", revenue=1),
            fact("A", CUR_DAY, buybox="rogue", revenue=1),
            fact("B", PREV_DAY, buybox="ROGUE "),
            fact("B", CUR_DAY, buybox="Friend"),
            fact("C", CUR_DAY, buybox="untracked"),
            fact("A", CUR_DAY),
        ],
        comp=[comp_row("A", "X", "C"), comp_row("A", "Y", "C"), comp_row("B", "B", "S", month=1)],
        sellers=[(1, '{"friend ": 1}')],
    )
    assert rows(market.unauthorised_sellers(t)) == [(1, 1, "rogue", 2, 2, PREV_DAY, CUR_DAY, D("2.00"))]


def test_prices_are_compared_with_the_competitors_of_the_month(spark):
    t = world(
        spark,
        [
            fact("A", CUR_DAY, price=10),
            fact("A", CUR_DAY, price=0),
            fact("X", CUR_DAY, price=9),
            fact("X", CUR_DAY, price=12),
            fact("Y", CUR_DAY, price=10),
            fact("Z", CUR_DAY, price=1),
            fact("A", PREV_DAY, price=10),
            fact("X", PREV_DAY),
        ],
        comp=[
            comp_row("A", "X", "C"),
            comp_row("A", "X", "B"),
            comp_row("A", "Y", "C"),
            comp_row("A", "A", "C"),
            comp_row("A", "Z", "C", month=5),
            comp_row("A", "Z", "C", country="DE"),
            comp_row("A", "Z", "S"),
        ],
    )
    assert rows(market.competitor_prices(t)) == [(1, 1, "A", CUR_DAY, D("10.00"), D("9.00"), 2, 1)]


def test_planned_requests_find_their_own_brand(spark):
    t = world(
        spark,
        [fact("A", CUR_DAY), fact("B", EARLY_DAY), fact("C", CUR_DAY), fact("N", CUR_DAY)],
        [product("A", "Acme"), product("B", "old"), product("C", "untracked"), product("N", None)],
        comp=[comp_row(sku, "X", "C", month=1) for sku in ("A", "B", "N")],
    )
    planned = market.weekly_report_requests(t)
    assert [(r.request_id, r.as_of, r.category, r.brand) for r in planned.collect()] == [(1, CUR_DAY, "tools", "acme")]
    days = ReportPipeline(t.with_requests(planned)).brand_share_trend()
    assert [(r.crawl_date, r.day_upd, r.unit_share) for r in days.collect()] == [(CUR_DAY, 0, D("0.00"))]


def test_daily_share_counts_every_brand_in_the_total(spark):
    t = world(
        spark,
        [fact("A", CUR_DAY, upd=1), fact("N", CUR_DAY, upd=2), fact("R", PREV_DAY, upd=5)],
        [product("A", "acme"), product("N", None), product("R", "rival")],
    )
    assert rows(ReportPipeline(t).brand_share_trend()) == [(1, CUR_DAY, 1, 3, D("33.33"))]


def test_history_counts_each_crawl_row_once_across_restarts(spark, scratch):
    t = world(
        spark,
        [fact("A", CUR_DAY, upd=1), fact("B", PREV_DAY, upd=2), fact("A", CUR_DAY, upd=4)],
        [product("A", "acme"), product("B", None)],
    )
    feed, out = f"{scratch}/history/feed", f"{scratch}/history/out"

    def deliver(name, rows):
        rows.write.parquet(f"{feed}/{name}")
        start_market_history(read_feed(spark, f"{feed}/*"), t, out).awaitTermination()

    deliver("first", t.sku_analytics)
    # a run that was stopped before its manifest leaves totals that nobody reads
    market.market_totals(t.sku_analytics, market.client_catalog(t)).write.partitionBy("crawl_date").parquet(f"{out}/rows/run=stopped")
    late = t.sku_analytics.where("upd = 2")
    deliver("late", late)
    expected = rows(market.market_totals(t.sku_analytics.union(late), market.client_catalog(t)))
    assert rows(read_market_history(spark, out)) == expected

    # the stream forgets that it finished its last micro-batch and replays it
    finished = f"{out}/checkpoint/commits"
    for name in os.listdir(finished):
        if name.strip(".").split(".")[0] == "1":  # the entry and its checksum
            os.remove(f"{finished}/{name}")
    start_market_history(read_feed(spark, f"{feed}/*"), t, out).awaitTermination()
    assert rows(read_market_history(spark, out)) == expected
