"""The report document and the restartable batch writer."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from shelfscope.plans.report import SECTIONS, brand_report
from shelfscope.sources import load_report_tables

WHEN = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_report_tables(spark, f"{data_dir}/sf0.001")


def test_document_has_every_array_key(tables):
    r = tables.report_requests.orderBy("request_id").first()
    doc = json.loads(
        brand_report(tables, r.client_id, r.as_of, r.period_start, r.category, r.brand, r.channel_id, WHEN)
        .first()["report"]
    )
    assert list(doc) == [
        "client_id", "report_generated_at", "data_start_date", "data_end_date",
        "section_1", "section_2", "section_3", "channel_details",
    ]
    for section, entries in SECTIONS.items():
        assert list(doc[section]) == [key for key, _, _ in entries]
        for value in doc[section].values():
            assert value is None or (isinstance(value, list) and value)
    assert doc["report_generated_at"].startswith("2023-06-01T00:00:00")


def test_every_odd_request_gets_a_parseable_document(spark, data_dir):
    from shelfscope.plans import queries

    folder = f"{data_dir}/odd"
    docs = queries.brand_reports(spark, folder, WHEN).collect()
    requests = load_report_tables(spark, folder).report_requests.collect()
    assert sorted(d.request_id for d in docs) == sorted(r.request_id for r in requests)
    by_id = {r.request_id: r for r in requests}
    for d in docs:
        doc = json.loads(d.report)
        r = by_id[d.request_id]
        assert doc["client_id"] == r.client_id
        assert doc["data_start_date"] == r.as_of.isoformat()
        assert len(doc["section_1"]["sec1_ms_discreet_values"]) == 1
        top = doc["section_3"]["top_products"] or []
        assert len({p["sku"] for p in top}) <= 5
