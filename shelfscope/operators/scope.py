"""Scoping: from report requests and raw tables to each request's facts.

A request names a client, a sales channel, a category, a brand and two dates:
``as_of`` (the last day reported) and ``period_start`` (the first day of the
current period).  From them:

* WINDOW is ``as_of - 28`` .. ``as_of``; no crawl row outside it is read.
* CUR is ``period_start`` .. ``as_of`` and PREV the 7 days before
  ``period_start``, both clipped to WINDOW.

The facts of a request are its window crawl rows joined to the brand-mapped
catalog rows of its client, channel, country and category.  They depend on
the request only through the *slice* ``(client, channel, country, category)``
and the window dates, so the fact join is done once per slice and the rows
are then fanned out to requests by ``(slice, crawl_date)``.  The work on the
large table therefore does not grow with the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import normalise_name
from shelfscope.operators.days import crawl_days
from shelfscope.sources.tables import ReportTables

LOOKBACK_DAYS = 28
PREV_DAYS = 7

# The catalog slice a request reads: its client, channel, lower-cased country
# and category argument (matched against the lower-cased catalog category).
SLICE = ["client_id", "channel_id", "country", "category_key"]

# Tasks that share the rows of one key in a join of many rows with many requests.
SPREAD = 16
# The same where rows are only repeated: a few keys have much of the result, so their
# parts must be small beside what a task writes on average.
REPEATED_SPREAD = 64

# Crawl measures that count as zero when missing.
ZERO_FILLED = [
    "organic_impressions",
    "paid_impressions",
    "overall_impressions",
    "upd",
    "price",
    "revenue",
    "rating_count",
]

DAILY_COLUMNS = [
    "sku",
    "channel_id",
    "crawl_date",
    "dq_score",
    "visibility_score",
    "availability_score",
    "buyability_score",
    "pricing_score",
    "organic_impressions",
    "paid_impressions",
    "overall_impressions",
    "upd",
    "price",
    "revenue",
    "bsr_2",
    "availability",
    "rating",
    "rating_count",
    "buybox",
    "review",
]


def request_context(
    requests: DataFrame,
    client_master: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    prev_days: int = PREV_DAYS,
) -> DataFrame:
    """One row per request with its arguments, client country and period bounds.

    The request's ``category`` and ``brand`` arguments are renamed
    ``req_category`` and ``req_brand`` so they never clash with the fact
    columns of the same names.  ``category_key`` is the category argument as
    it is matched against lower-cased catalog categories.
    """
    countries = client_master.select(
        F.col("id").alias("client_id"), F.lower("country").alias("country")
    )
    window_start = F.date_sub("as_of", lookback_days)
    return (
        requests.join(countries, "client_id", "left")
        .select(
            "request_id",
            "client_id",
            "channel_id",
            F.col("category").alias("req_category"),
            F.col("brand").alias("req_brand"),
            "as_of",
            "period_start",
            "country",
            F.col("category").alias("category_key"),
            window_start.alias("window_start"),
            F.greatest("period_start", window_start).alias("cur_start"),
            F.col("as_of").alias("cur_end"),
            F.greatest(F.date_sub("period_start", prev_days), window_start).alias("prev_start"),
            F.least(F.date_sub("period_start", 1), F.col("as_of")).alias("prev_end"),
        )
    )


def request_periods(ctx: DataFrame) -> DataFrame:
    """The country and date ranges of each request."""
    return ctx.select(
        "request_id", "country", "window_start", "cur_start", "cur_end", "prev_start", "prev_end"
    )


def scan_bounds(ctx: DataFrame) -> dict[str, tuple] | None:
    """Least and greatest client, channel and WINDOW day over all requests.

    Used as literal bounds so the scan of the fact table prunes row groups
    and partitions; one tiny aggregate over the requests.  None without
    requests.
    """
    ends = {"client_id": ("client_id", "client_id"), "channel_id": ("channel_id", "channel_id"), "crawl_date": ("window_start", "as_of")}
    row = ctx.agg(
        *[F.min(lo).alias(f"{c}_lo") for c, (lo, _) in ends.items()],
        *[F.max(hi).alias(f"{c}_hi") for c, (_, hi) in ends.items()],
    ).first()
    found = {c: (row[f"{c}_lo"], row[f"{c}_hi"]) for c in ends}
    return None if any(None in pair for pair in found.values()) else found


def request_days(ctx: DataFrame) -> DataFrame:
    """One row per request and day of its WINDOW, flagged CUR and PREV.

    Joining on ``(slice, crawl_date)`` instead of on the slice alone spreads
    a busy client over its days and turns the date range into an equi-key.
    """
    day = F.col("crawl_date")
    return (
        ctx.select("*", F.explode(F.sequence("window_start", "as_of")).alias("crawl_date"))
        .withColumn("is_cur", day.between(F.col("cur_start"), F.col("cur_end")))
        .withColumn("is_prev", day.between(F.col("prev_start"), F.col("prev_end")))
    )


def spread_join(rows: DataFrame, few: DataFrame, keys: list[str], by: str = "sku", parts: int = SPREAD) -> DataFrame:
    """Join on ``keys`` where a busy key would keep one task busy: its ``rows`` are dealt into ``parts``.

    Every part gets all of the key's ``few``; ``rows`` are dealt by their column ``by``.
    The hint keeps Spark from broadcasting ``rows`` that are small before the
    join, which would leave the long result to the tasks that hold ``few``.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    copies = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # A fixed number of partitions: they are small before the join and large after it.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, *keys, "_part").join(copies.hint("shuffle_hash"), [*keys, "_part"]).drop("_part")


def repeated(joined: DataFrame) -> DataFrame:
    """Rows joined to their ``request_groups``, once for each request of the group."""
    kept = [c for c in joined.columns if c != "_requests"]
    return joined.select(F.inline("_requests"), *kept)


def request_groups(requests: DataFrame, keys: list[str]) -> DataFrame:
    """The ids of the requests that share their ``keys``, as one array."""
    return requests.groupBy(*keys).agg(F.collect_list(F.struct("request_id")).alias("_requests"))


def for_requests(rows: DataFrame, requests: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Each row once for every request with its ``keys``.

    The ids of requests travel as arrays and rows are repeated last, so what
    is shuffled grows with the rows and with the requests, not with their pairs.
    """
    return repeated(spread_join(rows, request_groups(requests, keys), keys, by, REPEATED_SPREAD))


def for_requests_of_day(rows: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """Each daily row once for every request with its ``keys`` whose WINDOW holds the day, repeated last."""
    keys = [*keys, "crawl_date"]
    return repeated(rows.join(request_groups(request_days(requests), keys), keys))


def _within(rows: DataFrame, bounds: dict[str, tuple] | None) -> DataFrame:
    """Rows inside the overall bounds of the requests."""
    if bounds is None:
        return rows.where(F.lit(False))
    for column, (lo, hi) in bounds.items():
        rows = rows.where(F.col(column).between(F.lit(lo), F.lit(hi)))
    return rows


def daily_rows(sku_analytics: DataFrame, bounds: dict[str, tuple] | None) -> DataFrame:
    """Crawl rows inside the overall bounds of the requests, missing measures set to 0."""
    rows = _within(sku_analytics, bounds)
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(rows.schema[c].dataType)) for c in ZERO_FILLED}
    return rows.select("client_id", *[zero.get(c, F.col(c)).alias(c) for c in DAILY_COLUMNS])


def daily_metrics(
    ctx: DataFrame, sku_analytics: DataFrame, bounds: dict[str, tuple] | None = None
) -> DataFrame:
    """Each request's crawl rows of its client and channel over WINDOW."""
    rows = daily_rows(sku_analytics, bounds if bounds is not None else scan_bounds(ctx))
    return for_requests_of_day(rows, ctx, ["client_id", "channel_id"]).select("request_id", *DAILY_COLUMNS)


def category_catalog(ctx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows of each request's client, channel, country and category."""
    cat = catalog.select(
        "client_id",
        "channel_id",
        F.lower("country_code").alias("country"),
        F.lower("category").alias("category_key"),
        "channel_sku_id",
        "sku_title",
        "category",
        "sub_category",
    )
    return for_requests(cat, ctx, SLICE, "channel_sku_id").select(
        "request_id",
        "client_id",
        "channel_id",
        "channel_sku_id",
        "sku_title",
        "category",
        "sub_category",
    )


def _normalised_brand_map(mapping: DataFrame) -> DataFrame:
    return mapping.select(
        "client_id", "channel_id", "channel_sku_id", normalise_name("brand").alias("brand")
    )


def brand_map(ctx: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each request's SKU-to-brand rows on its channel, brands normalised."""
    rows = _normalised_brand_map(mapping)
    return for_requests(rows, ctx, ["client_id", "channel_id"], "channel_sku_id").select(
        "request_id", "channel_sku_id", "channel_id", "brand"
    )


# What a competitor list is for: a client's channel and country in one month.
MONTH_LIST = ["client_id", "channel_id", "country", "year", "month"]


def _competitor_lists(ctx: DataFrame, comp_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests and the listed pairs, both with the columns of ``MONTH_LIST``."""
    pairs = comp_list.select(
        "client_id",
        "channel_id",
        F.lower("country_code").alias("country"),
        "year",
        "month",
        "asin",
        "prod_target",
        "type",
    )
    keys = ctx.select(
        "request_id",
        "client_id",
        "channel_id",
        "country",
        F.year("period_start").alias("year"),
        F.month("period_start").alias("month"),
    )
    return keys, pairs


PAIR_COLUMNS = ["request_id", "client_id", "channel_id", "asin", "prod_target", "type"]


def competitor_set(ctx: DataFrame, comp_list: DataFrame) -> DataFrame:
    """Competitor pairs of each request's slice in the month of ``period_start``."""
    keys, pairs = _competitor_lists(ctx, comp_list)
    return for_requests(pairs, keys, MONTH_LIST, "asin").select(*PAIR_COLUMNS)


def competitors_of(ctx: DataFrame, comp_list: DataFrame, products: DataFrame) -> DataFrame:
    """The part of ``competitor_set`` that lists competitors of ``products`` (``request_id, asin``)."""
    keys, pairs = _competitor_lists(ctx, comp_list)
    wanted = keys.join(products.distinct(), "request_id")
    return wanted.join(pairs, [*MONTH_LIST, "asin"]).select(*PAIR_COLUMNS)


def branded_catalog(ctx: DataFrame, tables: ReportTables) -> DataFrame:
    """Each request's category catalog rows with the mapped brand attached.

    Catalog and brand map are joined once per slice, whatever the number of
    requests that read it.
    """
    return for_requests(slice_catalog(ctx, tables), ctx, SLICE, "sku").select(
        "request_id",
        "client_id",
        "channel_id",
        F.col("sku").alias("channel_sku_id"),
        "sku_title",
        "category",
        "sub_category",
        "brand",
    )


def slice_catalog(ctx: DataFrame, tables: ReportTables) -> DataFrame:
    """Brand-mapped catalog rows of every slice some request reads.

    Request independent: each catalog row appears once per brand-map row of
    its SKU, so repeated rows multiply facts exactly as the reports require.
    """
    slices = ctx.where(F.col("country").isNotNull()).select(*SLICE).distinct()
    cat = tables.pfm_vcm_master.select(
        "client_id",
        "channel_id",
        F.lower("country_code").alias("country"),
        F.lower("category").alias("category_key"),
        F.col("channel_sku_id").alias("sku"),
        "sku_title",
        "category",
        "sub_category",
    ).join(slices, SLICE, "left_semi")
    bm = _normalised_brand_map(tables.client_level_brand_sku_mapping).withColumnRenamed(
        "channel_sku_id", "sku"
    )
    return cat.join(bm, ["client_id", "channel_id", "sku"])


def product_days(
    ctx: DataFrame, tables: ReportTables, sellers: DataFrame | None = None, bounds: dict[str, tuple] | None = None
) -> DataFrame:
    """Products' days (``operators.days``) within the overall bounds of the requests.

    Requests pick their own days when they are joined; picking them here would
    shuffle every day once more.  The days come from the stored product history if the inputs have one, and
    else from the crawl rows.  With ``sellers`` (``client_id, seller``),
    ``held_rows`` counts the rows with a buy-box holder and
    ``authorised_rows`` those whose holder is one of them.
    """
    days = tables.product_days if tables.product_days is not None else crawl_days(tables.sku_analytics)
    days = _within(days, bounds if bounds is not None else scan_bounds(ctx))
    if sellers is None:
        return days.drop("sellers")
    names = sellers.groupBy("client_id").agg(F.collect_set("seller").alias("preferred"))
    held = lambda entries: F.aggregate(entries, F.lit(0).cast("bigint"), lambda total, s: total + s["held"])
    authorised = F.filter("sellers", lambda s: F.array_contains("preferred", s["seller"]))
    return (
        days.join(names, "client_id", "left")
        .withColumn("held_rows", held(F.col("sellers")))
        .withColumn("authorised_rows", held(authorised))
        .drop("sellers", "preferred")
    )


def slice_facts(
    ctx: DataFrame,
    tables: ReportTables,
    sellers: DataFrame | None = None,
    bounds: dict[str, tuple] | None = None,
) -> DataFrame:
    """Window crawl rows joined to their slice catalog, once per slice.

    With ``sellers`` (``client_id, seller``), each row also carries
    ``bb_authorised``: its buy-box holder, normalised, is one of the client's
    preferred sellers.
    """
    rows = daily_rows(tables.sku_analytics, bounds if bounds is not None else scan_bounds(ctx))
    facts = rows.join(slice_catalog(ctx, tables), ["client_id", "channel_id", "sku"])
    if sellers is not None:
        names = sellers.select(
            "client_id", F.col("seller").alias("bb_seller"), F.lit(True).alias("bb_authorised")
        )
        facts = (
            facts.withColumn("bb_seller", normalise_name("buybox"))
            .join(names, ["client_id", "bb_seller"], "left")
            .withColumn("bb_authorised", F.coalesce("bb_authorised", F.lit(False)))
            .drop("bb_seller")
        )
    return facts


# Output columns of the SKU-day facts; ``upd`` is published as ``unit_per_day``.
FACT_COLUMNS = [
    "request_id",
    "sku_title",
    "category",
    "sub_category",
    "brand",
    "sku",
    "channel_id",
    "crawl_date",
    "dq_score",
    "visibility_score",
    "availability_score",
    "buyability_score",
    "pricing_score",
    "organic_impressions",
    "paid_impressions",
    "overall_impressions",
    "unit_per_day",
    "price",
    "revenue",
    "bsr_2",
    "availability",
    "rating",
    "rating_count",
    "buybox",
    "review",
]


def fan_out(ctx: DataFrame, facts_by_slice: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Give slice-level daily rows to every request whose window holds the day.

    Adds ``request_id``, ``req_brand``, ``is_cur`` and ``is_prev`` (plus any
    request columns named in ``keep``).
    """
    cols = ["request_id", "req_brand", "is_cur", "is_prev", *(keep or [])]
    days = request_days(ctx).select(*SLICE, "crawl_date", *cols)
    return facts_by_slice.join(days, [*SLICE, "crawl_date"])


def sku_day_facts(ctx: DataFrame, facts_by_slice: DataFrame) -> DataFrame:
    """The SKU-day facts of each request, all brands of its category."""
    facts = for_requests_of_day(facts_by_slice, ctx, SLICE).withColumnRenamed("upd", "unit_per_day")
    return facts.select(*FACT_COLUMNS)
