"""A brand's best-selling products and their places in the sales ranks of their category.

A rank counts the products ahead, so the few products that are asked for can
be placed without ranking the others.  The products of a category are dealt to
several tasks.  Each names its own best products of a brand, and then counts
its products ahead of the best of all tasks.  Only these names and counts are
shuffled for a request, however many products its category has.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.scope import SLICE, SPREAD

PERIODS = ["window_start", "as_of", "cur_start", "cur_end", "prev_start", "prev_end"]
_PART = ["slice_id", "part"]
_NOT_ASKED = -(2**63)  # the brand of products that no request is about


def _sums(sales: pd.DataFrame, products: np.ndarray, column: str) -> Callable[[int, int], np.ndarray]:
    """A function of a first and last day: the sum of ``column`` between them for each of the sorted ``products``."""
    days, day = np.unique(sales["day"].to_numpy(), return_inverse=True)
    through = np.zeros((len(days) + 1, len(products)), dtype="int64")
    np.add.at(through, (day + 1, np.searchsorted(products, sales["product"].to_numpy())), sales[column].to_numpy())
    np.cumsum(through, axis=0, out=through)

    def between(first: int, last: int) -> np.ndarray:
        start, end = np.searchsorted(days, first), np.searchsorted(days, last, side="right")
        return through[max(start, end)] - through[start]

    return between


def _best(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The k best products of each request's brand among the ``sales`` of one task."""

    def best(sales: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        found = []
        asked = dict(list(requests.groupby("brand_id")))
        for brand, own in sales.groupby("brand_id"):
            products = np.unique(own["product"].to_numpy())
            units, rows = _sums(own, products, "units"), _sums(own, products, "ranked")
            for r in asked[brand].itertuples() if brand in asked else ():
                now, before = units(r.cur_start, r.cur_end), units(r.prev_start, r.prev_end)
                ranked = np.flatnonzero(rows(r.window_start, r.as_of))
                first = ranked[np.argsort(-now[ranked], kind="stable")[:k]]
                found += [(r.request_id, products[n], now[n], before[n]) for n in first]
        return pd.DataFrame(found, columns=["request_id", "product", "curr_upd", "prev_upd"])

    return best


def _ahead(sales: pd.DataFrame, leaders: pd.DataFrame) -> pd.DataFrame:
    """How many products of one task are ahead of each leader, by current and by previous units."""
    found = []
    products = np.unique(sales["product"].to_numpy())
    units, rows = _sums(sales, products, "units"), _sums(sales, products, "ranked")
    for (window_start, as_of, *periods), placed in leaders.groupby(PERIODS) if len(products) else ():
        ranked = rows(window_start, as_of) > 0
        names, now, before = products[ranked], units(*periods[:2])[ranked], units(*periods[2:])[ranked]
        for r in placed.itertuples():
            earlier = np.searchsorted(names, r.product)  # equal units: the smaller number is ahead
            more = [
                np.count_nonzero(sold > own) + np.count_nonzero(sold[:earlier] == own)
                for sold, own in ((now, r.curr_upd), (before, r.prev_upd))
            ]
            found.append((r.request_id, r.product, *more))
    return pd.DataFrame(found, columns=["request_id", "product", "curr_ahead", "prev_ahead"])


def brand_leaders(requests: DataFrame, days: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The k best products of each request's brand by CUR units, with their ranks in the whole category.

    The order is that of ``product.sku_sales_rank``.  ``requests`` is a request
    context, ``days`` are ``scope.product_days`` and ``products`` come from
    ``product.numbered_products``.
    """
    number = lambda *keys: F.min("request_id").over(Window.partitionBy(*keys))
    asked = requests.where(F.col("req_brand").isNotNull()).select(
        "request_id",
        *SLICE,
        F.col("req_brand").alias("brand"),
        number(*SLICE).alias("slice_id"),
        number(*SLICE, "req_brand").alias("brand_id"),
        *[F.unix_date(day).alias(day) for day in PERIODS],
    )
    numbered = (
        products.join(asked.select(*SLICE, "slice_id").distinct(), SLICE)
        .join(asked.select(*SLICE, "brand", "brand_id").distinct(), [*SLICE, "brand"], "left")
        .select("client_id", "channel_id", "sku", "slice_id", "product", "copies", F.coalesce("brand_id", F.lit(_NOT_ASKED)).alias("brand_id"))
    )
    sales = (
        days.where(F.col("ranked_rows") > 0)
        .select("client_id", "channel_id", "sku", "crawl_date", "ranked_units", "ranked_rows")
        .join(numbered, ["client_id", "channel_id", "sku"])
        .select(
            "slice_id",
            F.pmod(F.xxhash64("product"), F.lit(SPREAD)).cast("int").alias("part"),
            "product",
            "brand_id",
            F.unix_date("crawl_date").alias("day"),
            (F.col("ranked_units") * F.col("copies")).cast("bigint").alias("units"),
            F.col("ranked_rows").cast("bigint").alias("ranked"),
        )
        # A fixed number of partitions: the rows are short, and their work is large for their bytes.
        .repartition(int(days.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_PART)
    )
    every_part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    periods = asked.select("request_id", "slice_id", "brand_id", *PERIODS)

    def with_sales(rows: DataFrame, found: Callable, schema: str) -> DataFrame:
        # columns of their own, as both sides come from the requests
        dealt = rows.select(*[F.col(c).alias(c) for c in rows.columns], every_part)
        return sales.groupBy(*_PART).cogroup(dealt.groupBy(*_PART)).applyInPandas(found, schema)

    best = with_sales(periods, _best(k), "request_id bigint, product bigint, curr_upd bigint, prev_upd bigint")
    order = Window.partitionBy("request_id").orderBy(F.desc("curr_upd"), "product")
    leaders = best.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n")
    ahead = with_sales(
        leaders.join(periods, "request_id"), _ahead, "request_id bigint, product bigint, curr_ahead bigint, prev_ahead bigint"
    )
    return ahead.groupBy("request_id", "product").agg(
        (F.sum("curr_ahead") + 1).alias("curr_bsr"), (F.sum("prev_ahead") + 1).alias("prev_bsr")
    )
