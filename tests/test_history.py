"""Stored histories: merged runs, restarts, and reports that read them."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.days import PRODUCT_DAYS, crawl_days, merge_days
from shelfscope.operators.reference_sql import PRODUCT_DAY_HISTORY_SQL
from shelfscope.plans import queries
from shelfscope.plans.pipeline import ReportPipeline
from shelfscope.plans.report import report_documents
from shelfscope.sources import load_report_tables
from shelfscope.streaming.history import read_feed, read_product_history, start_product_history
from shelfscope.streaming.store import SummedHistory
from tests.compare import diff, duckdb_over, duck_bag, spark_bag

WHEN = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_match_the_reference(spark, data_dir, folder):
    found = queries.product_day_history(spark, f"{data_dir}/{folder}")
    assert found.dtypes == spark.createDataFrame([], PRODUCT_DAYS).dtypes
    text = F.concat_ws(";", F.transform("sellers", lambda s: F.concat_ws("=", s["seller"], s["held"])))
    columns, mine = spark_bag(found.withColumn("sellers", text))
    names, theirs = duck_bag(duckdb_over(f"{data_dir}/{folder}"), PRODUCT_DAY_HISTORY_SQL)
    assert columns == names and mine == theirs, diff(mine, theirs)


def test_reports_from_the_history_equal_those_from_crawl_rows(spark, data_dir, scratch):
    for folder in ("sf0.001", "odd"):
        tables, out = load_report_tables(spark, f"{data_dir}/{folder}"), f"{scratch}/history-{folder}"
        start_product_history(read_feed(spark, f"{data_dir}/{folder}/{{sku_analytics}}.parquet"), out).awaitTermination()
        # Nothing is left of the crawl rows, so the reports can't read them.
        stored = replace(tables, sku_analytics=tables.sku_analytics.where("false"), product_days=read_product_history(spark, out))
        whole, summed = (_rows(report_documents(ReportPipeline(t, store_aggregates=True), WHEN)) for t in (tables, stored))
        assert whole == summed


def test_runs_are_merged_and_a_stop_changes_nothing(monkeypatch, spark, data_dir, scratch):
    crawl = load_report_tables(spark, f"{data_dir}/sf0.001").sku_analytics.where("crawl_date < '2023-03-16'")
    parts = [crawl.where(F.pmod(F.xxhash64("sku"), F.lit(9)) == n) for n in range(9)]
    store = SummedHistory(spark, f"{scratch}/merged", PRODUCT_DAYS, merge_days, merge_runs=2)
    assert store.read().count() == 0
    for batch, part in enumerate(parts[:7]):
        store.add(merge_days(crawl_days(part)), batch)
    assert len(store.runs()[1]) == 3  # 7 micro-batches: one run each of 4, 2 and 1

    before, write = _rows(store.read()), store._write
    written = []

    def stopping(rows):
        if len(written) == 2:
            raise RuntimeError("stopped for the test")
        written.append(write(rows))
        return written[-1]

    monkeypatch.setattr(store, "_write", stopping)
    with pytest.raises(RuntimeError):  # in the middle of merging
        store.add(merge_days(crawl_days(parts[7])), 7)
    assert _rows(store.read()) == before
    monkeypatch.setattr(store, "_write", write)
    for batch in (7, 7, 8, 3):  # replayed micro-batches count once
        store.add(merge_days(crawl_days(parts[batch])), batch)
    assert len(store.runs()[1]) == 2 and _rows(store.read()) == _rows(merge_days(crawl_days(crawl)))


def test_reports_read_only_their_days_of_the_history(spark, data_dir, scratch):
    tables = load_report_tables(spark, f"{data_dir}/sf0.001")
    store = SummedHistory(spark, f"{scratch}/pruned", PRODUCT_DAYS, merge_days)
    store.add(merge_days(crawl_days(tables.sku_analytics)), 0)
    plan = ReportPipeline(replace(tables, product_days=store.read())).market_share()._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "pruned" in line)
    assert "crawl_date" in scan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    assert "client_id" in scan.split("PushedFilters:")[1] and "sellers" not in scan.split("ReadSchema:")[1]
