"""The nested JSON report document.

The document of a request holds a header (``client_id``,
``report_generated_at``, ``data_start_date`` = ``as_of``, ``data_end_date`` =
``period_start``) and three sections of arrays, one array per report query,
each element an object of that query's columns without ``request_id``:

* ``section_1`` - brand: shares, share of voice, rival ranks and trends,
  the growth waterfall and the listing scorecard;
* ``section_2`` - sub-categories: waterfall, top three, daily units,
  leading brands and scorecards;
* ``section_3`` - the top products' scorecards;

plus ``channel_details``.  An array without rows is JSON ``null`` (never
``[]``), NULL fields are written out, and key spellings follow the
established report format (including ``discreet`` and ``lates``).

All arrays of all requests are built by one aggregate over the union of
the section rows, so a whole table of requests is one job with a fixed
number of shuffles.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.documents import document_cells
from shelfscope.plans.pipeline import ReportPipeline
from shelfscope.sources.tables import ReportTables

# (array key, query name, [(column, key in the document)] or None for all columns)
SECTIONS: dict[str, list[tuple[str, str, list[tuple[str, str]] | None]]] = {
    "section_1": [
        ("sec1_ms_discreet_values", "market_share", None),
        ("sec1_sov_discreet_values", "share_of_voice", None),
        ("sec1_ms_top_brand_ranks", "top_rivals_by_units", None),
        ("sec1_ms_date_wise_brands", "units_trend", None),
        ("sec1_sov_top_brand_ranks", "top_rivals_by_impressions", None),
        ("sec1_sov_date_wise_brands", "impressions_trend", None),
        ("category_waterfall_data", "brand_waterfall", None),
        ("section3_cte_dq_data", "brand_scorecard", None),
    ],
    "section_2": [
        ("subcat_waterfall_data", "subcategory_waterfall", None),
        (
            "section2_subcat_firstbox",
            "top_subcategories",
            [
                ("sub_category", "name"),
                ("curr_ms_share", "curr_market_share_by_volume"),
                ("prev_ms_share", "prev_market_share_by_volume"),
            ],
        ),
        (
            "section2_subcat_firstbox_datechart",
            "subcategory_daily_units",
            [("sub_category", "sub_category"), ("crawl_date", "crawl_date"), ("day_upd", "day_upd")],
        ),
        (
            "sec2_brand_wise_rank",
            "subcategory_top_brands",
            [
                ("sub_category", "sub_category"),
                ("brand", "brand"),
                ("sub_cat_brand_percent", "brand_percent"),
            ],
        ),
        ("dq_sub_cat", "subcategory_scorecard", None),
    ],
    "section_3": [("top_products", "product_scorecard", None)],
}
CHANNEL_ARRAY = ("channel_details", "channel_details", None)

#: The keys that identify the objects of an array, in the order that tells them apart.
ARRAY_KEYS = {
    "sec1_ms_top_brand_ranks": ["brand"],
    "sec1_ms_date_wise_brands": ["crawl_date", "brand"],
    "sec1_sov_top_brand_ranks": ["brand"],
    "sec1_sov_date_wise_brands": ["crawl_date", "brand"],
    "category_waterfall_data": ["brand"],
    "subcat_waterfall_data": ["sub_category"],
    "section2_subcat_firstbox": ["name"],
    "section2_subcat_firstbox_datechart": ["sub_category", "crawl_date"],
    "sec2_brand_wise_rank": ["sub_category", "brand"],
    "dq_sub_cat": ["sub_category"],
    "top_products": ["curr_bsr", "curr_org_impr", "prev_org_impr", "curr_paid_impr", "prev_paid_impr"],
}


def report_document_cells(documents: DataFrame) -> DataFrame:
    """Report documents (request_id, report) with one row per value, to compare them exactly.

    The time of generation is left out, since it differs between runs.
    """
    cells = document_cells(documents, "request_id", "report", ARRAY_KEYS)
    return cells.where((F.col("path") != "") | (F.col("field") != "report_generated_at"))


def _tagged(df: DataFrame, fields: list[tuple[str, str]] | None, key: str) -> DataFrame:
    """Rows of ``df`` as ``(request_id, key, obj)``, ``obj`` the row as a JSON object."""
    if fields is None:
        fields = [(c, c) for c in df.columns if c != "request_id"]
    obj = F.struct(*[F.col(src).alias(dst) for src, dst in fields])
    return df.select(
        "request_id",
        F.lit(key).alias("key"),
        F.to_json(obj, {"ignoreNullFields": "false"}).alias("obj"),
    )


def report_documents(pipeline: ReportPipeline, generated_at: dt.datetime) -> DataFrame:
    """``(request_id, report)``: the JSON document of every request of ``pipeline``.

    The rows of all sections are tagged with their array key and unioned;
    one aggregate collects each array (sorted, so documents are
    reproducible), one pivot turns the arrays into columns, and one join
    puts them under the request's header.  Arrays hold semi-structured
    ``VARIANT`` objects, so sections of different shapes share one column.
    """
    entries = [entry for section in SECTIONS.values() for entry in section] + [CHANNEL_ARRAY]
    with pipeline.per_distinct_request() as p:
        header = p.ctx.select("request_id", "client_id", "as_of", "period_start")
        tagged = [_tagged(getattr(p, query)(), fields, key) for key, query, fields in entries]
    rows = reduce(DataFrame.unionByName, tagged)
    arrays = rows.groupBy("request_id", "key").agg(
        F.transform(F.sort_array(F.collect_list("obj")), F.parse_json).alias("objects")
    )
    keys = [key for key, _, _ in entries]
    wide = arrays.groupBy("request_id").pivot("key", keys).agg(F.first("objects"))
    doc = header.join(wide, "request_id", "left")

    def section(name: str) -> Column:
        return F.struct(*[F.col(key) for key, _, _ in SECTIONS[name]])

    report = F.struct(
        F.col("client_id"),
        F.lit(generated_at).cast("timestamp").alias("report_generated_at"),
        F.col("as_of").alias("data_start_date"),
        F.col("period_start").alias("data_end_date"),
        section("section_1").alias("section_1"),
        section("section_2").alias("section_2"),
        section("section_3").alias("section_3"),
        F.col(CHANNEL_ARRAY[0]),
    )
    docs = doc.select("request_id", F.to_json(report, {"ignoreNullFields": "false"}).alias("report"))
    return pipeline.fan_out(docs)


def _request_frame(
    spark: SparkSession,
    client_id: int,
    as_of: dt.date,
    period_start: dt.date,
    category: str,
    brand: str,
    channel_id: int,
) -> DataFrame:
    from shelfscope.sources.schemas import REPORT_REQUESTS

    return spark.createDataFrame(
        [(0, client_id, as_of, period_start, category, brand, channel_id)], REPORT_REQUESTS
    )


def brand_report(
    tables: ReportTables,
    client_id: int,
    as_of: dt.date,
    period_start: dt.date,
    category: str,
    brand: str,
    channel_id: int,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """The report document of one request given as its six arguments.

    Returns one row with column ``report``, also for an unknown client (its
    arrays are null apart from the rows of zeros of the share and scorecard
    arrays).  Arguments are used exactly as given: a capitalised category or
    brand matches nothing.  A client listed twice in ``client_master`` has
    no defined country and raises ``ValueError``.
    """
    spark = tables.sku_analytics.sparkSession
    listed = tables.client_master.where(F.col("id") == F.lit(client_id)).limit(2).count()
    if listed > 1:
        raise ValueError(f"client {client_id} appears more than once in client_master")
    when = generated_at or dt.datetime.now(dt.timezone.utc)
    requests = _request_frame(spark, client_id, as_of, period_start, category, brand, channel_id)
    pipeline = ReportPipeline(tables, requests, dedupe=False, store_aggregates=True)
    return report_documents(pipeline, when).select("report")
