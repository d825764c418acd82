"""What is stored or shuffled grows with the inputs, not with pairs of requests and products."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import ranking, scope
from shelfscope.plans import pipeline
from shelfscope.plans.report import report_documents
from shelfscope.storage import materialize
from shelfscope.streaming import history
from tests.builders import AS_OF, CUR_DAY, PERIOD_START, fact, product, world


def _stored(monkeypatch, spark, build):
    """The frames that ``build`` stores for four requests over 20 products."""
    products = [product(f"P{n:02}", "acme" if n < 2 else "other") for n in range(20)]
    facts = [fact(f"P{n:02}", CUR_DAY, upd=n) for n in range(20)]
    requests = [(n, 1, AS_OF + dt.timedelta(days=n), PERIOD_START, "tools", "acme", 1) for n in range(4)]
    stored = [spark.range(0)]
    for module in (ranking, pipeline):
        monkeypatch.setattr(module, "materialize", lambda df: stored.append(materialize(df)) or stored[-1], raising=False)
    build(world(spark, facts, products, requests=requests))
    return stored


@pytest.mark.parametrize(
    "name",
    [
        "buybox_counts",
        "competitor_impressions",
        "out_of_stock_rate",
        "price_and_rating",
        "product_scorecard",
        "relative_visibility",
        "review_snapshot",
        "sku_sales_rank",
        "top_products",
        "relative_visibility_paid_baseline",
    ],
)
def test_pairs_of_requests_and_products_are_not_stored(monkeypatch, spark, name):
    stored = _stored(monkeypatch, spark, lambda tables: getattr(pipeline.ReportPipeline(tables), name)())
    assert max(df.count() for df in stored) <= 20


def test_report_documents_do_not_store_pairs_of_requests_and_products(monkeypatch, spark):
    when = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
    build = lambda tables: report_documents(pipeline.ReportPipeline(tables, store_aggregates=True), when)
    assert max(df.count() for df in _stored(monkeypatch, spark, build)) <= 20


def _plan(spark, name):
    result = getattr(pipeline.ReportPipeline(world(spark, [fact("A", CUR_DAY)], [product("A", "acme")])), name)()
    return result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "daily_metrics",
        "sku_day_facts",
        "buybox_seller_type",
        "competitor_set",
        "brand_map",
        "category_catalog",
        "branded_catalog",
        "sku_period_scores",
    ],
)
def test_rows_are_repeated_for_requests_last(spark, name):
    after, found, _ = _plan(spark, name).partition("Generate inline(")
    assert found and "Join" not in after and "Exchange" not in after


@pytest.mark.parametrize(
    "name",
    [
        "sku_period_scores",
        "brand_scorecard",
        "subcategory_scorecard",
    ],
)
def test_scores_are_not_shuffled_by_request_and_product(spark, name):
    assert not re.search(r"Aggregate\(keys=\[request_id#\d+L?, sku#", _plan(spark, name))


@pytest.mark.parametrize(
    "name",
    [
        "product_scorecard",
        "competitor_impressions",
        "out_of_stock_rate",
        "price_and_rating",
        "relative_visibility",
        "review_snapshot",
        "relative_visibility_paid_baseline",
        "top_products",
    ],
)
def test_top_products_do_not_shuffle_their_whole_category(monkeypatch, spark, name):
    plans = []
    kept = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df)
    monkeypatch.setattr(pipeline, "materialize", kept)
    getattr(pipeline.ReportPipeline(world(spark, [fact("A", CUR_DAY)], [product("A", "acme")])), name)()
    assert plans and not any(re.search(r"hashpartitioning\(sig_id|collect_list\(", plan) for plan in plans)


def test_small_tables_are_not_broadcast_before_they_are_repeated(spark):
    few = world(spark, [], [product(f"P{n}", "acme") for n in range(20)])
    result = pipeline.ReportPipeline(few).brand_map()
    assert len(result.collect()) == 20
    plan = result._jdf.queryExecution().executedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "ShuffledHashJoin" in last_join and "BuildRight" in last_join


def test_crawl_rows_are_shuffled_once_for_the_history_and_not_to_read_it(monkeypatch, spark, scratch):
    rows = world(spark, [fact("A", CUR_DAY, upd=2), fact("A", CUR_DAY, upd=3), fact("B", CUR_DAY)]).sku_analytics
    store, plans = history._product_store(spark, f"{scratch}/once"), []
    write = store._write
    monkeypatch.setattr(store, "_write", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    store.add(history._days_of(rows), 0)
    assert plans[0].count("Exchange ") == 1
    stored = store.read()
    assert sorted((r.sku, r.crawl_rows, r.units) for r in stored.collect()) == [("A", 2, 5), ("B", 1, 0)]
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()


def test_only_days_of_top_products_and_their_competitors_are_shuffled(monkeypatch, spark):
    rows = [fact(f"P{n:03}", CUR_DAY, upd=n, availability="unavailable") for n in range(200)]
    products = [product(f"P{n:03}", "acme" if n < 2 else "other") for n in range(200)]
    plans = []
    kept = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df)
    monkeypatch.setattr(pipeline, "materialize", kept)
    result = pipeline.ReportPipeline(world(spark, rows, products)).out_of_stock_rate()
    assert sorted((r.sku, float(r.curr_oos)) for r in result.collect()) == [("P000", 100.0), ("P001", 100.0)]
    assert re.search(r"BroadcastHashJoin \[_code#\d+L?\], \[_code#\d+L?\], LeftSemi", plans[-1])


def test_result_of_one_busy_key_is_shared_by_all_tasks(spark):
    rows = spark.range(8000).select((F.col("id") % 1).alias("key"), F.col("id").cast("string").alias("sku"))
    requests = spark.range(1).select(F.col("id").alias("key"), F.col("id").alias("request_id"))
    joined = scope.for_requests(rows, requests, ["key"], "sku")
    written = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(written) == 8000 and max(written) < 1.75 * 8000 / 8
