"""A brand's best products have the places that a ranking of the whole category gives them."""

from __future__ import annotations

import datetime as dt
import random

from shelfscope.plans.pipeline import ReportPipeline
from tests.builders import AS_OF, CUR_DAY, PERIOD_START, PREV_DAY, fact, product, world


def test_places_equal_those_of_the_whole_ranking(spark):
    rnd = random.Random(3)
    names = [f"P{n:02}" for n in range(60)]
    products = [product(name, rnd.choice(["acme", "bolt", None])) for name in names]
    products += products[:3]  # listed twice: their units count four times
    facts = [
        fact(name, day, upd=rnd.randint(0, 3), bsr_2=rnd.choice([1, 1, None]))
        for name in names
        for day in (PREV_DAY, CUR_DAY, CUR_DAY + dt.timedelta(days=1))
    ]
    requests = [
        (1, 1, AS_OF, PERIOD_START, "tools", "acme", 1),
        (2, 1, AS_OF, PERIOD_START, "tools", "bolt", 1),
        (3, 1, CUR_DAY, PREV_DAY, "tools", "acme", 1),
    ]
    reports = ReportPipeline(world(spark, facts, products, requests=requests))
    brands = {1: "acme", 2: "bolt", 3: "acme"}
    ranked = sorted((r.request_id, r.curr_bsr, r.prev_bsr, r.sku) for r in reports.sku_sales_rank().collect() if r.brand == brands[r.request_id])
    expected = [row for n in brands for row in [r for r in ranked if r[0] == n][:5]]
    assert len(expected) == 15
    assert sorted((r.request_id, r.curr_bsr, r.prev_bsr, r.sku) for r in reports.top_products().collect()) == expected
