"""The two shared aggregates every report section derives from.

*Market cube* - per slice, brand, sub-category and day: units, revenue and
the three impression sums.  Every request of a slice reads the same cube, so
its size is set by brands x sub-categories x days, however many requests
there are.  *Market periods* are its sums over the periods of a signature;
the own brand is applied when requests look them up.

*SKU summary* - per period signature and (sku, title, brand, sub-category):
period sums and non-NULL counts of every measure the brand and product
sections need.  A signature is a request without its brand argument (slice
and dates): requests for different brands of one category and period share
the same sums.  There are as many rows as pairs of signatures and products,
so the summary is never stored or shuffled whole: each section asks for the
products and measures it needs.  Means are kept as sum and count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.days import SCORES
from shelfscope.operators.scope import SLICE, fan_out, spread_join


def market_cube(days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per slice, brand, sub-category and day: units, revenue and impressions.

    ``days`` are ``scope.product_days``, ``catalog`` is a ``scope.slice_catalog``.
    """
    measures = {"units": "units", "revenue": "revenue"}
    measures |= {name: f"{name}_impressions" for name in ("organic", "paid", "overall")}
    by_slice = days.join(catalog, PRODUCT)
    return by_slice.groupBy(*SLICE, "brand", "sub_category", "crawl_date").agg(
        *[F.sum(column).alias(name) for name, column in measures.items()]
    )


def market_periods(signatures: DataFrame, cube: DataFrame) -> DataFrame:
    """Per signature, brand and sub-category with facts in the WINDOW: sums of the market cube.

    Prefix ``cur_``/``prev_`` is the period, ``win_`` the whole WINDOW;
    ``cur_days`` counts the days with facts in the current period.
    ``signatures`` is a request context with one row per signature, whose
    ``request_id`` names the signature (``sig_id`` in the result).
    """
    sums = [F.sum(F.when(F.col("is_cur"), F.lit(1)).otherwise(0)).alias("cur_days")]
    for measure in ("units", "revenue", "organic", "paid"):
        sums += [
            F.sum(F.when(F.col(f"is_{p}"), F.col(measure))).alias(f"{p}_{measure}") for p in ("cur", "prev")
        ]
    sums += [F.sum(measure).alias(f"win_{measure}") for measure in ("units", "overall")]
    days = fan_out(signatures, cube).withColumnRenamed("request_id", "sig_id")
    return days.groupBy("sig_id", "brand", "sub_category").agg(*sums)


def request_market(periods: DataFrame, requests: DataFrame) -> DataFrame:
    """The market periods of each request's signature, with ``own`` marking the request's brand.

    ``requests`` holds ``request_id, sig_id, req_brand``; the match is exact
    and case-sensitive, and a NULL brand is never own.
    """
    own = F.coalesce(F.col("brand") == F.col("req_brand"), F.lit(False))
    return periods.join(requests.select("request_id", "sig_id", "req_brand"), "sig_id").withColumn("own", own)


PRODUCT = ["client_id", "channel_id", "sku"]


def catalog_products(catalog: DataFrame, by: list[str]) -> DataFrame:
    """The products of each slice by ``sku`` and the columns ``by``; ``copies`` counts their catalog rows.

    A product's facts count once for each of these rows.
    """
    return catalog.groupBy(*SLICE, "sku", *by).agg(F.count(F.lit(1)).alias("copies"))


# The additive measures every report period sums, by the columns of a product's day that hold them.
_DAY_COLUMNS = {
    "organic": "organic_impressions",
    "paid": "paid_impressions",
    "units": "units",
    "units_ranked": "ranked_units",
    "price_sum": "price_total",
    "rows": "crawl_rows",
    "unavailable": "unavailable_rows",
    "availability_known": "availability_rows",
    "bb_total": "held_rows",
    "bb_authorised": "authorised_rows",
    "ranked_rows": "ranked_rows",
    "rating_sum": "rating_total",
    "rating_n": "rating_rows",
    **{f"{short}_{s}": f"{s}_{part}" for s in SCORES for short, part in (("sum", "total"), ("n", "rows"))},
}


def _daily_measures() -> dict[str, Column]:
    """The measures summed per product and day."""
    return {name: F.sum(column) for name, column in _DAY_COLUMNS.items()}


# What the sales ranks and the listing scores need of a product's days.
RANKED = ["units_ranked", "ranked_rows"]
SCORED = ["organic", "paid", *[f"{part}_{s}" for s in SCORES for part in ("sum", "n")]]


def sku_profiles(days: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Per product: its measures summed from its first day up to each day.

    ``days`` is an array with one element per day from the product's first
    to its last day with facts (``first_day`` .. ), each holding the
    cumulative sums of every measure (or of those named) through that day,
    plus that day's own largest rating count.  Any period sum is then the
    difference of two elements, whatever request asks for it.

    Built with one daily aggregate, a running-sum window and an expansion of
    each day up to the next one, all over one partitioning by product, so
    the fact rows are shuffled once, without their catalog texts.  A window
    holds one product's days, never more.
    """
    sums = {name: total for name, total in _daily_measures().items() if measures is None or name in (*measures, "rows")}
    counts = ["day_rating_count"] if measures is None else []
    # one shuffle by product serves the daily sums, the running window and the arrays
    daily = days.repartition(*PRODUCT).groupBy(*PRODUCT, "crawl_date").agg(
        *[total.alias(name) for name, total in sums.items()],
        *[F.max("rating_count").alias(name) for name in counts],
    )
    by_day = Window.partitionBy(*PRODUCT).orderBy("crawl_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = daily.select(
        *PRODUCT,
        "crawl_date",
        F.lead("crawl_date").over(by_day).alias("next_day"),
        *counts,
        *[F.sum(name).over(running).alias(name) for name in sums],
    )
    # each day's sums hold until the day before the product's next day with facts
    last = F.coalesce(F.date_sub("next_day", 1), F.col("crawl_date"))
    expanded = cumulative.select(
        "*", F.posexplode(F.sequence("crawl_date", last)).alias("_gap", "day")
    )
    element = F.struct(
        F.col("day"),
        *[F.col(name) for name in sums],
        *[F.when(F.col("_gap") == 0, F.col(name)).alias(name) for name in counts],
    )
    return expanded.groupBy(*PRODUCT).agg(
        F.min("day").alias("first_day"), F.sort_array(F.collect_list(element)).alias("days")
    )


def _element(day: Column) -> tuple[Column, Column]:
    """The ``days`` element holding the sums through ``day`` and its index.

    The element is the last one not after ``day``; the index is negative
    when ``day`` is before the product's first day.
    """
    index = F.datediff(day, F.col("first_day"))
    last = F.size("days") - 1
    return F.element_at("days", F.least(F.greatest(index, F.lit(0)), last) + 1), index


# What the outputs on top products need of a product's days, summed by period and over the WINDOW.
_BY_PERIOD = ["organic", "paid", "price_sum", "rows", "unavailable", "availability_known", "bb_total", "bb_authorised"]
_BY_WINDOW = ["rating_sum", "rating_n"]


# Values of the filter that drops the days of products nobody asks for: it stays a few MB, however many products there are.
_SKU_CODES = 2**20


def days_of_few(days: DataFrame, products: DataFrame) -> DataFrame:
    """Days of ``products``, and few others: dropped where they are read, before they are shuffled.

    Products are told apart by short codes of their ``sku``.  Some share a
    code, so the result must still be joined to the products themselves.
    """
    code = F.pmod(F.xxhash64("sku"), F.lit(_SKU_CODES)).alias("_code")
    return days.withColumn("_code", code).join(F.broadcast(products.select(code).distinct()), "_code", "left_semi").drop("_code")


def product_totals(needed: DataFrame, days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Period sums of the few products that each request names, straight from their days.

    ``needed`` is a request context with a ``sku``, ``days`` are
    ``scope.product_days`` with sellers and ``catalog`` is a
    ``scope.slice_catalog``.  Only days of these products are shuffled, once and
    by product, and the sums are made where they arrive.  Columns are named as in ``sku_summary``.
    """
    keys = [*SLICE, "sku"]
    copies = catalog_products(catalog.join(needed.select(*keys).distinct(), keys, "left_semi"), [])
    dates = ["window_start", "as_of", "period_start", "cur_start", "cur_end", "prev_start", "prev_end"]
    wanted = needed.join(copies, keys).select(*PRODUCT, "request_id", "copies", *dates)
    rows = days_of_few(days, needed).join(wanted, PRODUCT).where(F.col("crawl_date").between(F.col("window_start"), F.col("as_of")))
    times = F.first("copies")
    sums = []
    for p in ("cur", "prev"):
        inside = F.col("crawl_date").between(F.col(f"{p}_start"), F.col(f"{p}_end"))
        sums += [
            (F.sum(F.when(inside, F.col(_DAY_COLUMNS[name])).otherwise(0)) * times).alias(f"{p}_{name}") for name in _BY_PERIOD
        ]
    sums += [(F.sum(_DAY_COLUMNS[name]) * times).alias(f"win_{name}") for name in _BY_WINDOW]
    for name, day in {"review_as_of": F.col("as_of"), "review_before_period": F.date_sub("period_start", 1)}.items():
        sums.append(F.max(F.when(F.col("crawl_date") == day, F.col("rating_count"))).alias(name))
    return rows.groupBy(*PRODUCT, "request_id").agg(*sums).drop("client_id", "channel_id")


def sku_summary(
    signatures: DataFrame,
    days: DataFrame,
    products: DataFrame,
    measures: list[str] | None = None,
    keys: list[str] = SLICE,
) -> DataFrame:
    """Per signature and product: period sums and counts, read off cumulative profiles (``sku_profiles``).

    ``signatures`` is a request context with one row per signature, whose
    ``request_id`` names the signature (``sig_id`` in the result).  Each is
    paired with the ``products`` (``catalog_products``) that share its
    ``keys``, and every sum is the difference of two elements of a profile:
    neither fact rows nor results are shuffled per signature.  ``days`` are
    ``scope.product_days``.  Products without facts in the signature's
    WINDOW are left out.

    Prefix ``cur_``/``prev_`` is the period; ``win_`` is the whole WINDOW.
    ``*_sum_<score>``/``*_n_<score>`` are sums and non-NULL counts of a score;
    ``*_rows`` counts fact rows; ``*_units_ranked`` sums units on rows with a
    best-seller rank.  ``measures`` names those that are needed (all).
    """
    needed = products.select(*PRODUCT).distinct()
    profiles = sku_profiles(days.join(needed, PRODUCT, "left_semi"), measures).join(products, PRODUCT)
    described = [c for c in products.columns if c not in (*SLICE, "copies")]
    dates = ["window_start", "cur_start", "cur_end", "prev_start", "prev_end", "as_of", "period_start"]
    sigs = signatures.select(*keys, F.col("request_id").alias("sig_id"), *dates)
    # The range ends to look up: each element is fetched once per pair.
    ends = {
        "cur_end": F.col("cur_end"),
        "cur_before": F.date_sub("cur_start", 1),
        "prev_end": F.col("prev_end"),
        "prev_before": F.date_sub("prev_start", 1),
        "win_end": F.col("as_of"),
        "win_before": F.date_sub("window_start", 1),
        "period_before": F.date_sub("period_start", 1),
    }
    looked_up = []
    for name, day in ends.items():
        element, index = _element(day)
        looked_up += [element.alias(f"_e_{name}"), index.alias(f"_i_{name}")]
    pairs = spread_join(profiles, sigs, keys).select(
        "sig_id", *described, "copies", *dates, F.size("days").alias("_n"), *looked_up
    )

    def through(end: str, measure: str) -> Column:
        return F.when(F.col(f"_i_{end}") < 0, F.lit(0)).otherwise(F.col(f"_e_{end}")[measure])

    def range_sum(period: str, measure: str) -> Column:
        total = (through(f"{period}_end", measure) - through(f"{period}_before", measure)) * F.col("copies")
        if period == "win":  # the window is never empty
            return total
        empty = F.col(f"{period}_start") > F.col(f"{period}_end")
        return F.when(empty, F.lit(0)).otherwise(total)

    def on_day(end: str, measure: str) -> Column:
        inside = F.col(f"_i_{end}").between(F.lit(0), F.col("_n") - 1)
        return F.when(inside, F.col(f"_e_{end}")[measure])

    summed = [name for name in _daily_measures() if measures is None or name in (*measures, "rows")]
    cols = []
    for p in ("cur", "prev"):
        cols += [range_sum(p, name).alias(f"{p}_{name}") for name in summed if name not in _WINDOW_ONLY]
    cols += [range_sum("win", name).alias(f"win_{name}") for name in summed if name in (*_WINDOW_ONLY, "rows")]
    if measures is None:
        before_in_window = F.date_sub("period_start", 1).between(F.col("window_start"), F.col("as_of"))
        cols += [
            on_day("win_end", "day_rating_count").alias("review_as_of"),
            F.when(before_in_window, on_day("period_before", "day_rating_count")).alias(
                "review_before_period"
            ),
        ]
    return pairs.select("sig_id", *described, *cols).where(F.col("win_rows") > 0)


# Measures only ever summed over the whole WINDOW.
_WINDOW_ONLY = ("ranked_rows", "rating_sum", "rating_n")
