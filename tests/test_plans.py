"""Shape of the physical plans: pushed-down scans, no Python, no cartesian products."""

from __future__ import annotations

import pytest

from shelfscope.plans.pipeline import ReportPipeline
from shelfscope.sources import load_report_tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.fixture(scope="module")
def pipeline(spark, data_dir):
    return ReportPipeline(load_report_tables(spark, f"{data_dir}/sf0.001"))


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["market_share", "units_trend", "subcategory_top_brands", "brand_scorecard", "sku_sales_rank"],
)
def test_no_python_and_no_cartesian_product(pipeline, name):
    plan = _plan(getattr(pipeline, name)())
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_fact_scan_is_pruned_and_bounded_by_the_requests(pipeline):
    plan = _plan(pipeline.market_share())
    scans = [line for line in plan.splitlines() if "sku_analytics" in line and "FileScan" in line]
    assert scans, plan
    for scan in scans:
        pushed = scan.split("PushedFilters:")[1]
        assert all(f"({column}," in pushed for column in ("crawl_date", "client_id", "channel_id")), scan
        schema = scan.split("ReadSchema:")[1]
        # only the keys and the summed measures are read, never the free text
        assert "review" not in schema and "buybox" not in schema


def test_sales_rank_spreads_a_request_over_all_tasks(pipeline):
    from pyspark.sql import functions as F

    from shelfscope.operators.product import ranked_products
    from shelfscope.operators.ranking import range_placed

    products = ranked_products(pipeline.summary)
    placed = _plan(range_placed(products, ["sig_id"], [F.col("curr_upd").desc()]))
    assert "rangepartitioning" in placed.lower() and "SinglePartition" not in placed
    assert "SinglePartition" not in _plan(pipeline.sku_sales_rank())


def test_scorecards_sum_only_the_requested_brands(pipeline):
    asked = [line for line in _plan(pipeline.brand_scorecard()).splitlines() if "LeftSemi" in line]
    assert any("brand" in line for line in asked)


def test_all_requests_of_a_slice_share_one_market_cube(pipeline):
    from shelfscope.operators.scope import SLICE

    keys = [*SLICE, "brand", "sub_category", "crawl_date"]
    assert set(pipeline.cube.columns) == {*keys, "units", "revenue", "organic", "paid", "overall"}
    assert pipeline.cube.groupBy(*keys).count().where("count > 1").isEmpty()
