"""Report documents taken apart into cells."""

from __future__ import annotations

import datetime as dt
import json
import random

from shelfscope.plans import queries
from shelfscope.plans.report import ARRAY_KEYS, SECTIONS, report_document_cells

# Made-up document with every kind of value.
DOCUMENT = {
    "client_id": 7, "report_generated_at": "2023-06-01T00:00:00Z", "data_start_date": "2023-05-01",
    "section_1": {
        "sec1_ms_discreet_values": [{"curr_ms_value": 12.50, "prev_ms_value": None}],
        "sec1_ms_date_wise_brands": [
            {"crawl_date": "2023-05-02", "brand": "b", "day_upd": 10}, {"crawl_date": "2023-05-01", "brand": None, "day_upd": 0},
            {"crawl_date": "2023-05-01", "brand": "é", "day_upd": -100}, {"crawl_date": "2023-05-01", "brand": "Z", "day_upd": 5},
        ],
        "category_waterfall_data": None,
    },
    "section_3": {"top_products": [{"curr_bsr": n, "sku": f"S{n}"} for n in (10, 9, None, 100)]},
    "channel_details": [{"id": 3, "name": "Shop 1.0"}],
}
CELLS = {
    ("", 0, "client_id", "7"), ("", 0, "data_start_date", "2023-05-01"),
    ("section_1.sec1_ms_discreet_values", 1, "curr_ms_value", "12.5"), ("section_1.sec1_ms_discreet_values", 1, "prev_ms_value", None),
    *(
        ("section_1.sec1_ms_date_wise_brands", n, key, value)
        for n, row in enumerate([("2023-05-01", "Z", "5"), ("2023-05-01", "é", "-100"), ("2023-05-01", None, "0"), ("2023-05-02", "b", "10")], 1)
        for key, value in zip(("crawl_date", "brand", "day_upd"), row)
    ),
    ("section_1", 0, "category_waterfall_data", None),
    *(("section_3.top_products", n, key, value) for n, row in enumerate([("9", "S9"), ("10", "S10"), ("100", "S100"), (None, "SNone")], 1) for key, value in zip(("curr_bsr", "sku"), row)),
    ("channel_details", 1, "id", "3"), ("channel_details", 1, "name", "Shop 1.0"),
}


def _shuffled(value, rng):
    if isinstance(value, dict):
        return {k: _shuffled(v, rng) for k, v in rng.sample(list(value.items()), len(value))}
    return [_shuffled(v, rng) for v in rng.sample(value, len(value))] if isinstance(value, list) else value


def test_cells_do_not_depend_on_formatting_or_order(spark):
    rng = random.Random(4)
    texts = [json.dumps(DOCUMENT), json.dumps(_shuffled(DOCUMENT, rng), indent=3, ensure_ascii=False).replace("12.5", "1.25e1"), json.dumps(_shuffled(DOCUMENT, rng)).replace("12.5", "12.500")]
    docs = spark.createDataFrame([*enumerate(texts), (9, None), (10, "{}")], "request_id long, report string")
    found = report_document_cells(docs).collect()
    for i in range(len(texts)):
        mine = [tuple(r)[1:] for r in found if r.request_id == i]
        assert len(mine) == len(CELLS) and set(mine) == CELLS
    assert {r.request_id for r in found} == {0, 1, 2}


def test_every_value_of_the_reports_is_a_cell(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = {r.request_id: json.loads(r.report) for r in queries.brand_reports(spark, folder, dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)).collect()}

    def leaves(value):
        return sum(map(leaves, value.values() if isinstance(value, dict) else value)) if isinstance(value, (dict, list)) else 1

    cells = queries.report_document_cells(spark, folder).collect()
    assert len(cells) == sum(leaves(d) - 1 for d in docs.values())
    assert len({(r.request_id, r.path, r.position, r.field) for r in cells}) == len(cells)
    for r in cells:
        if r.position == 0:
            value = docs[r.request_id]
            for key in [*filter(None, r.path.split(".")), r.field]:
                value = value[key]
            assert (value and str(value)) == r.value or value == 0
    assert set(ARRAY_KEYS) <= {key for entries in SECTIONS.values() for key, _, _ in entries}
