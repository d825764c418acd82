"""Hand-worked cases of the report semantics, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from shelfscope.plans.pipeline import ReportPipeline
from shelfscope.plans.report import brand_report
from shelfscope.operators.product import preferred_seller_names
from tests.builders import (
    AS_OF,
    CUR_DAY,
    EARLY_DAY,
    PERIOD_START,
    PREV_DAY,
    comp_row,
    fact,
    product,
    world,
)

D = Decimal


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_window_reads_only_its_29_days(spark):
    days = [AS_OF - dt.timedelta(days=29), AS_OF - dt.timedelta(days=28), AS_OF, AS_OF + dt.timedelta(days=1)]
    t = world(spark, [fact("A", d, upd=1) for d in days], [product("A", "acme")])
    got = ReportPipeline(t).daily_metrics()
    assert rows(got, "crawl_date") == [(days[1],), (days[2],)]


def test_rival_ranks_cover_the_whole_window(spark):
    facts = [fact("P1", EARLY_DAY, upd=100), fact("P2", CUR_DAY, upd=10), fact("A", CUR_DAY, upd=5)]
    t = world(spark, facts, [product("A", "acme"), product("P1", "zeta"), product("P2", "beta")])
    got = ReportPipeline(t).top_rivals_by_units()
    assert rows(got, "brand", "ranks") == [("beta", 2), ("zeta", 1)]


def test_dense_rank_keeps_ties(spark):
    units = {"P1": 50, "P2": 50, "P3": 40, "P4": 30, "P5": 20}
    facts = [fact(s, CUR_DAY, upd=u) for s, u in units.items()]
    prods = [product(s, f"brand {s.lower()}") for s in units]
    got = ReportPipeline(world(spark, facts, prods)).top_rivals_by_units()
    assert sorted(r["ranks"] for r in got.collect()) == [1, 1, 2, 3]


def test_null_brand_counts_in_totals_but_is_no_rival(spark):
    facts = [fact("A", CUR_DAY, upd=10), fact("N", CUR_DAY, upd=30)]
    t = world(spark, facts, [product("A", "acme"), product("N", None)])
    p = ReportPipeline(t)
    assert p.market_share().first()["curr_ms_vol"] == D("25.00")
    assert p.top_rivals_by_units().count() == 0


def test_arguments_are_not_normalised(spark):
    facts = [fact("A", CUR_DAY, upd=10)]
    req = [(1, 1, AS_OF, PERIOD_START, "tools", "Acme", 1)]
    p = ReportPipeline(world(spark, facts, [product("A", " Acme ")], requests=req))
    assert p.market_share().first()["curr_ms_vol"] == D("0.00")
    assert rows(p.top_rivals_by_units(), "brand") == [("acme",)]


def test_growth_without_cur_rows_is_zero_but_zero_units_is_minus_100(spark):
    prods = [product("A", "acme")]
    p = ReportPipeline(world(spark, [fact("A", PREV_DAY, upd=10)], prods))
    assert p.brand_growth().first()["brand_change"] == D("0.00")
    facts = [fact("A", PREV_DAY, upd=10), fact("A", CUR_DAY, upd=0)]
    p = ReportPipeline(world(spark, facts, prods))
    growth = p.brand_growth().first()
    assert growth["brand_change"] == D("-100.00")
    assert p.growth_residual().first()["ms_others"] == D("100.00")


def test_scoreless_sku_weighs_fully_in_both_scorecards(spark):
    facts = [
        fact("A", CUR_DAY, upd=1, dq_score=80, organic_impressions=100),
        fact("B", CUR_DAY, upd=1, organic_impressions=100),
    ]
    p = ReportPipeline(world(spark, facts, [product("A", "acme"), product("B", "acme")]))
    assert p.brand_scorecard().first()["curr_dq_score"] == D("40.00")
    assert p.subcategory_scorecard().first()["curr_dq_score"] == D("40.00")


def test_top_subcategories_break_ties_by_name_and_put_null_last(spark):
    subcats = ["b", "a", "d", "c"]
    facts = [fact(f"S{i}", CUR_DAY, upd=5) for i in range(4)]
    prods = [product(f"S{i}", "acme", sub_category=s) for i, s in enumerate(subcats)]
    p = ReportPipeline(world(spark, facts, prods))
    assert rows(p.top_subcategories(), "sub_category") == [("a",), ("b",), ("c",)]

    facts.append(fact("SN", CUR_DAY, upd=50))
    prods.append(product("SN", "acme", sub_category=None))
    p = ReportPipeline(world(spark, facts, prods))
    top = [r["sub_category"] for r in p.top_subcategories().collect()]
    assert None in top and len(top) == 3
    daily = {r["sub_category"] for r in p.subcategory_daily_units().collect()}
    assert None not in daily


def test_brand_ranks_use_rounded_shares(spark):
    facts = [
        fact("X", CUR_DAY, upd=10001),
        fact("Y", CUR_DAY, upd=10004),
        fact("Z", CUR_DAY, upd=79995),
    ]
    prods = [product("X", "acme"), product("Y", "yak"), product("Z", "zed")]
    got = ReportPipeline(world(spark, facts, prods)).subcategory_top_brands()
    ranks = {r["brand"]: (r["sub_cat_brand_percent"], r["brand_rank"]) for r in got.collect()}
    assert ranks["acme"] == (D("10.00"), 2) and ranks["yak"] == (D("10.00"), 2)


def test_units_without_rank_count_in_shares_not_in_sales_rank(spark):
    facts = [fact("A", CUR_DAY, upd=100, bsr_2=None), fact("A", PREV_DAY, upd=7)]
    p = ReportPipeline(world(spark, facts, [product("A", "acme")]))
    assert p.market_share().first()["curr_ms_vol"] == D("100.00")
    assert rows(p.sku_sales_rank(), "sku", "curr_upd") == [("A", 0)]


def _visibility_world(spark, with_self=True):
    facts = [
        fact("A", CUR_DAY, upd=5, organic_impressions=50, paid_impressions=300),
        fact("C", CUR_DAY, upd=1, organic_impressions=100, paid_impressions=600),
    ]
    comp = [comp_row("A", "C", "C")] + ([comp_row("A", "A", "S")] if with_self else [])
    return world(spark, facts, [product("A", "acme"), product("C", "rival")], comp=comp)


def test_paid_visibility_uses_organic_maximum_unless_corrected(spark):
    p = ReportPipeline(_visibility_world(spark))
    cols = ("curr_org_impr", "curr_paid_impr")
    assert rows(p.relative_visibility(), *cols) == [(D("50.00"), D("300.00"))]
    assert rows(p.relative_visibility_paid_baseline(), *cols) == [(D("50.00"), D("50.00"))]


def test_product_without_self_row_has_null_visibility(spark):
    p = ReportPipeline(_visibility_world(spark, with_self=False))
    card = p.product_scorecard().first()
    assert card["sku"] == "A" and card["curr_org_impr"] is None


def test_seller_listed_twice_counts_each_day_once(spark):
    # made-up seller lists: the same seller under two spellings in two rows
    sellers = [(1, '{"Seller X": "authorised"}'), (1, '{" seller x ": "1P"}'), (1, '[1, 2]')]
    facts = [fact("A", CUR_DAY + dt.timedelta(days=i), upd=1, buybox=" SELLER X") for i in range(3)]
    facts.append(fact("A", PREV_DAY, upd=1, buybox="Other Shop"))
    p = ReportPipeline(world(spark, facts, [product("A", "acme")], sellers=sellers))
    got = p.buybox_counts().first()
    assert (got["bb_curr_authorized"], got["bb_curr_tot"]) == (3, 3)
    assert (got["bb_prev_authorized"], got["bb_prev_tot"]) == (0, 1)


def test_price_mean_counts_missing_price_as_zero(spark):
    facts = [fact("A", CUR_DAY, upd=1, price=10), fact("A", CUR_DAY + dt.timedelta(days=1), upd=1)]
    p = ReportPipeline(world(spark, facts, [product("A", "acme")]))
    got = p.price_and_rating().first()
    assert got["curr_lates_price"] == D("5.00") and got["prev_lates_price"] is None
    assert got["rating"] == D("0.0")


def test_review_snapshot_needs_a_row_on_the_day(spark):
    facts = [fact("A", AS_OF - dt.timedelta(days=1), upd=1, rating_count=40),
             fact("A", PERIOD_START - dt.timedelta(days=1), upd=1, rating_count=30)]
    got = ReportPipeline(world(spark, facts, [product("A", "acme")])).review_snapshot().first()
    assert got["latest_review"] is None and got["prev_review"] == 30


def test_repeated_brand_map_row_doubles_the_sku(spark):
    facts = [fact("A", CUR_DAY, upd=7)]
    t = world(spark, facts, [product("A", "acme")], extra_map=[(1, 1, "A", "ACME")])
    assert ReportPipeline(t).brand_daily_totals().first()["day_upd"] == 14


def test_unknown_client_gets_a_document_of_zeros_and_nulls(spark):
    t = world(spark, [fact("A", CUR_DAY, upd=1)], [product("A", "acme")])
    when = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
    doc = json.loads(brand_report(t, 9, AS_OF, PERIOD_START, "tools", "acme", 1, when).first()["report"])
    s1 = doc["section_1"]
    assert s1["sec1_ms_discreet_values"] == [
        {"curr_ms_value": 0, "prev_ms_value": 0, "curr_ms_vol": 0, "prev_ms_vol": 0}
    ]
    assert s1["sec1_ms_top_brand_ranks"] is None and s1["section3_cte_dq_data"][0]["curr_dq_score"] == 0
    assert all(v is None for v in doc["section_2"].values())
    assert doc["section_3"]["top_products"] is None
    assert doc["channel_details"] == [{"id": 1, "name": "Shop A"}]
    assert doc["data_start_date"] == "2023-04-30" and doc["data_end_date"] == "2023-04-24"


def _two_brand_world(spark, requests):
    facts = [
        fact("A", CUR_DAY, upd=9, dq_score=70, organic_impressions=40),
        fact("B", CUR_DAY, upd=4, dq_score=50, organic_impressions=10),
        fact("Z", CUR_DAY, upd=6, dq_score=90, organic_impressions=30),
        fact("Z", PREV_DAY, upd=2, dq_score=10, organic_impressions=5),
    ]
    prods = [product("A", "acme"), product("B", "acme", "Saws"), product("Z", "zeta")]
    return world(spark, facts, prods, requests=requests)


def test_requests_sharing_slice_and_dates_match_their_single_runs(spark):
    both = [
        (1, 1, AS_OF, PERIOD_START, "tools", "acme", 1),
        (2, 1, AS_OF, PERIOD_START, "tools", "zeta", 1),
        (3, 1, AS_OF, PERIOD_START, "tools", "acme", 1),  # same arguments as request 1
    ]
    batch = ReportPipeline(_two_brand_world(spark, both))
    for rid, _, *args in both:
        alone = ReportPipeline(_two_brand_world(spark, [(rid, 1, *args)]))
        for name in ("top_products", "brand_scorecard", "sku_period_scores", "market_share"):
            got = [r for r in getattr(batch, name)().collect() if r["request_id"] == rid]
            want = getattr(alone, name)().collect()
            assert sorted(map(tuple, got)) == sorted(map(tuple, want)), (rid, name)


def test_list_sizes_are_options(spark):
    units = {"P1": 50, "P2": 40, "P3": 30, "P4": 20}
    facts = [fact(s, CUR_DAY, upd=u) for s, u in units.items()]
    prods = [product(s, f"brand {s.lower()}") for s in units]
    p = ReportPipeline(world(spark, facts, prods), top_rivals=2)
    assert sorted(r["ranks"] for r in p.top_rivals_by_units().collect()) == [1, 2]


def test_report_of_a_client_listed_twice_is_refused(spark):
    t = world(spark, [fact("A", CUR_DAY, upd=1)], [product("A", "acme")], clients=[(1, "US"), (1, "GB")])
    with pytest.raises(ValueError):
        brand_report(t, 1, AS_OF, PERIOD_START, "tools", "acme", 1)


def test_review_before_a_clipped_period_is_missing(spark):
    # request 1 starts its current period 29 days before as_of, so the day
    # before it lies outside its window; request 2's window does read that day
    before = AS_OF - dt.timedelta(days=30)
    facts = [
        fact("A", before, upd=1, rating_count=11),
        fact("A", AS_OF, upd=3, rating_count=20),
        fact("A", AS_OF - dt.timedelta(days=6), upd=2, rating_count=15),
    ]
    requests = [
        (1, 1, AS_OF, AS_OF - dt.timedelta(days=29), "tools", "acme", 1),
        (2, 1, AS_OF - dt.timedelta(days=5), AS_OF - dt.timedelta(days=10), "tools", "acme", 1),
    ]
    p = ReportPipeline(world(spark, facts, [product("A", "acme")], requests=requests))
    got = {r["request_id"]: (r["latest_review"], r["prev_review"]) for r in p.review_snapshot().collect()}
    assert got[1] == (20, None)
    assert got[2] == (None, None)
    units = {r["request_id"]: r["curr_upd"] for r in p.sku_sales_rank().collect()}
    assert units == {1: 5, 2: 2}


def test_previous_price_that_rounds_to_zero_is_kept_and_all_zero_prices_are_null(spark):
    days = [PREV_DAY, PREV_DAY + dt.timedelta(days=1), PREV_DAY + dt.timedelta(days=2)]
    facts = [fact(sku, CUR_DAY, upd=1, price=5) for sku in "AB"]
    facts += [fact("A", day, price=price) for day, price in zip(days, ("0.01", "0", "0"))]
    facts += [fact("B", day, price="0") for day in days]
    p = ReportPipeline(world(spark, facts, [product("A", "acme"), product("B", "acme")]))
    got = {r["sku"]: r["prev_lates_price"] for r in p.price_and_rating().collect()}
    assert got == {"A": D("0.00"), "B": None}


def test_review_before_the_period_must_lie_in_the_window(spark):
    late = AS_OF + dt.timedelta(days=3)
    facts = [fact("A", CUR_DAY, upd=1), fact("A", late - dt.timedelta(days=1), rating_count=95)]
    # Other requests widen the dates that are read; they must not change this one's answer.
    requests = [(1, 1, AS_OF, late, "tools", "acme", 1)]
    requests += [(2 + n, 1, AS_OF + dt.timedelta(days=n), PERIOD_START, "tools", "acme", 1) for n in range(14)]
    p = ReportPipeline(world(spark, facts, [product("A", "acme")], requests=requests))
    assert all(r["prev_review"] is None for r in p.review_snapshot().where("request_id = 1").collect())
    totals = p.summary.where("review_before_period is not null")
    assert totals.count() == 0
