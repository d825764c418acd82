"""The report pipeline: one lazily built plan shared by every report query.

``ReportPipeline`` wires the operators together over a batch of requests.
Intermediate frames are built once per pipeline object, so queries that
share a step (the market cube, the SKU summary, the top products ...) share
one logical sub-plan, and Spark reuses the exchange when several outputs
end up in one job (the report document).

Requests with identical arguments produce identical reports, so the plan is
computed once per distinct ``(client, channel, category, brand, as_of,
period_start)`` and the results are fanned out to every ``request_id`` at the
end.  As orders grow while clients, channels and dates stay fixed, the work
follows the distinct orders, not the raw order count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators import brand, cube, leaders, product, scope, subcategory
from shelfscope.storage import materialize
from shelfscope.sources.tables import ReportTables

REQUEST_ARGS = ["client_id", "channel_id", "category", "brand", "as_of", "period_start"]
# A request without its brand: requests sharing these share every per-SKU sum.
SIGNATURE = ["client_id", "channel_id", "req_category", "as_of", "period_start"]


class ReportPipeline:
    """All report outputs for a batch of requests, as lazy DataFrames.

    Every public method returns a frame keyed by the original ``request_id``.
    The window (``lookback_days``), the previous period (``prev_days``) and
    the sizes of the rival, sub-category, brand and product lists are
    options with the report's defaults (28, 7, 3, 3, 5, 5).
    ``store_aggregates`` stores the market cube and the scorecards' sums once
    (see ``storage.materialize``); worth it when many outputs are built in
    one job, as for the report document.
    """

    def __init__(
        self,
        tables: ReportTables,
        requests: DataFrame | None = None,
        lookback_days: int = scope.LOOKBACK_DAYS,
        prev_days: int = scope.PREV_DAYS,
        dedupe: bool = True,
        store_aggregates: bool = False,
        top_rivals: int = brand.TOP_RIVALS,
        top_subcategories: int = subcategory.TOP_SUBCATEGORIES,
        top_brands: int = subcategory.TOP_BRANDS,
        top_products: int = product.TOP_PRODUCTS,
    ) -> None:
        self.tables = tables
        self.requests = requests if requests is not None else tables.report_requests
        if self.requests is None:
            raise ValueError("no report requests given")
        self.lookback_days = lookback_days
        self.prev_days = prev_days
        self.dedupe = dedupe
        self.store_aggregates = store_aggregates
        self.k_rivals = top_rivals
        self.k_subcategories = top_subcategories
        self.k_brands = top_brands
        self.k_products = top_products
        self._fanning = True
        self._stored: list[DataFrame] = []

    # ------------------------------------------------------------------
    # request scoping
    # ------------------------------------------------------------------
    @cached_property
    def _keys(self) -> DataFrame:
        """Distinct argument tuples, each named by its smallest request id."""
        return self.requests.groupBy(*REQUEST_ARGS).agg(F.min("request_id").alias("key_id"))

    @cached_property
    def _request_map(self) -> DataFrame:
        r, k = self.requests.alias("r"), self._keys.alias("k")
        cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in REQUEST_ARGS]
        return r.join(k, cond).select(F.col("r.request_id"), F.col("k.key_id"))

    @cached_property
    def ctx(self) -> DataFrame:
        """Request context over the distinct requests (``request_id`` = key id).

        ``sig_id`` names the request's signature by its smallest request id;
        the distinct requests of one signature differ only in brand.
        """
        unique = (
            self._keys.select(F.col("key_id").alias("request_id"), *REQUEST_ARGS)
            if self.dedupe
            else self.requests
        )
        ctx = scope.request_context(
            unique, self.tables.client_master, self.lookback_days, self.prev_days
        )
        return ctx.withColumn("sig_id", F.min("request_id").over(Window.partitionBy(*SIGNATURE)))

    @cached_property
    def _request_sigs(self) -> DataFrame:
        return self.ctx.select("request_id", "sig_id", "req_brand")

    @cached_property
    def _signatures(self) -> DataFrame:
        """One context row per signature, named by its ``sig_id``."""
        return self.ctx.where(F.col("request_id") == F.col("sig_id"))

    def _store(self, df: DataFrame) -> DataFrame:
        stored = materialize(df)
        self._stored.append(stored)
        return stored

    def release(self) -> None:
        """Drop the frames this pipeline stored in memory; its outputs are then recomputed.

        Frames written as reliable checkpoints are deleted by Spark's cleaner
        once nothing refers to them, if the session turns that on
        (``report_session`` does).
        """
        for df in self._stored:
            df.unpersist()
        self._stored.clear()

    @contextmanager
    def per_distinct_request(self) -> Iterator[ReportPipeline]:
        """Within this block, outputs stay keyed by distinct request (not fanned out)."""
        self._fanning = False
        try:
            yield self
        finally:
            self._fanning = True

    def fan_out(self, df: DataFrame) -> DataFrame:
        """Give a per-distinct-request result to every request sharing its arguments."""
        if not self.dedupe or not self._fanning:
            return df
        cols = [c for c in df.columns if c != "request_id"]
        return (
            df.withColumnRenamed("request_id", "key_id")
            .join(self._request_map, "key_id")
            .select("request_id", *cols)
        )

    @cached_property
    def bounds(self) -> dict[str, tuple] | None:
        return scope.scan_bounds(self.ctx)

    @cached_property
    def _sellers(self) -> DataFrame:
        return product.preferred_seller_names(self.tables.preferred_sellers)

    @cached_property
    def facts_by_slice(self) -> DataFrame:
        return scope.slice_facts(self.ctx, self.tables, self._sellers, self.bounds)

    @cached_property
    def _catalog(self) -> DataFrame:
        return scope.slice_catalog(self.ctx, self.tables)

    @cached_property
    def _product_days(self) -> DataFrame:
        return scope.product_days(self.ctx, self.tables, None, self.bounds)

    @cached_property
    def cube(self) -> DataFrame:
        built = cube.market_cube(self._product_days, self._catalog)
        return self._store(built) if self.store_aggregates else built

    @cached_property
    def _market(self) -> DataFrame:
        """The market's period sums as each distinct request sees them."""
        periods = cube.market_periods(self._signatures, self.cube)
        return cube.request_market(self._store(periods) if self.store_aggregates else periods, self._request_sigs)

    @cached_property
    def _held_days(self) -> DataFrame:
        return scope.product_days(self.ctx, self.tables, self._sellers, self.bounds)

    @cached_property
    def summary(self) -> DataFrame:
        """Every sum of every product for each signature; sections ask for what they need of it instead."""
        products = cube.catalog_products(self._catalog, ["sku_title", "brand", "sub_category"])
        return cube.sku_summary(self._signatures, self._held_days, products)

    def _every_request(self) -> DataFrame:
        """The context of every request, also of those that share their arguments.

        Large outputs are joined to it directly: giving them to the requests
        afterwards would shuffle them once more.
        """
        return self.fan_out(self.ctx)

    # ------------------------------------------------------------------
    # scoping queries
    # ------------------------------------------------------------------
    def request_periods(self) -> DataFrame:
        return self.fan_out(scope.request_periods(self.ctx))

    def daily_metrics(self) -> DataFrame:
        return scope.daily_metrics(self._every_request(), self.tables.sku_analytics, self.bounds)

    def category_catalog(self) -> DataFrame:
        return scope.category_catalog(self._every_request(), self.tables.pfm_vcm_master)

    def brand_map(self) -> DataFrame:
        return scope.brand_map(self._every_request(), self.tables.client_level_brand_sku_mapping)

    def competitor_set(self) -> DataFrame:
        return scope.competitor_set(self._every_request(), self.tables.comp_sku_list_month_level)

    def branded_catalog(self) -> DataFrame:
        return scope.branded_catalog(self._every_request(), self.tables)

    def sku_day_facts(self) -> DataFrame:
        return scope.sku_day_facts(self._every_request(), self.facts_by_slice)

    # ------------------------------------------------------------------
    # brand section
    # ------------------------------------------------------------------
    @cached_property
    def _totals(self) -> DataFrame:
        return brand.period_totals(self._market)

    @cached_property
    def _days(self) -> DataFrame:
        return brand.brand_days(self.ctx, self.cube)

    @cached_property
    def _daily(self) -> DataFrame:
        return brand.category_daily_totals(self.ctx, self.cube)

    @cached_property
    def _unit_rivals(self) -> DataFrame:
        return brand.top_rivals(self._market, "units", self.k_rivals)

    @cached_property
    def _impression_rivals(self) -> DataFrame:
        return brand.top_rivals(self._market, "overall", self.k_rivals)

    @cached_property
    def _growth(self) -> DataFrame:
        return brand.brand_growth(self._days, self._unit_rivals)

    @cached_property
    def _residual(self) -> DataFrame:
        return brand.growth_residual(self.ctx, self._growth)

    @cached_property
    def _scores(self) -> DataFrame:
        return brand.own_sku_scores(self.ctx, self._product_days, self._catalog)

    @cached_property
    def _terms(self) -> DataFrame:
        """A few rows per request, read by both scorecards."""
        built = brand.scorecard_terms(self._scores)
        return self._store(built) if self.store_aggregates else built

    def market_share(self) -> DataFrame:
        return self.fan_out(brand.market_share(self.ctx, self._totals))

    def share_of_voice(self) -> DataFrame:
        return self.fan_out(brand.share_of_voice(self.ctx, self._totals))

    def top_rivals_by_units(self) -> DataFrame:
        return self.fan_out(self._unit_rivals)

    def top_rivals_by_impressions(self) -> DataFrame:
        return self.fan_out(self._impression_rivals)

    def category_daily_totals(self) -> DataFrame:
        return self.fan_out(self._daily)

    def brand_daily_totals(self) -> DataFrame:
        return self.fan_out(brand.brand_daily_totals(self._days))

    def units_trend(self) -> DataFrame:
        return self.fan_out(brand.units_trend(self._days, self._daily, self._unit_rivals))

    def impressions_trend(self) -> DataFrame:
        return self.fan_out(
            brand.impressions_trend(self._days, self._daily, self._impression_rivals)
        )

    def brand_share_trend(self) -> DataFrame:
        return self.fan_out(brand.brand_share_trend(self._days))

    def brand_growth(self) -> DataFrame:
        return self.fan_out(self._growth)

    def growth_residual(self) -> DataFrame:
        return self.fan_out(self._residual)

    def brand_waterfall(self) -> DataFrame:
        return self.fan_out(brand.brand_waterfall(self._growth, self._residual))

    def sku_period_scores(self) -> DataFrame:
        # Requests with equal arguments share their scores: their ids travel as an array, and rows are repeated last.
        every = self._every_request()
        groups = scope.request_groups(every, [c for c in every.columns if c != "request_id"])
        scores = brand.own_sku_scores(groups.withColumnRenamed("_requests", "request_id"), self._product_days, self._catalog)
        return scope.repeated(brand.sku_period_scores(scores).withColumnRenamed("request_id", "_requests"))

    def brand_scorecard(self) -> DataFrame:
        return self.fan_out(brand.brand_scorecard(self.ctx, self._terms))

    # ------------------------------------------------------------------
    # sub-category section
    # ------------------------------------------------------------------
    @cached_property
    def _subcat_totals(self) -> DataFrame:
        return subcategory.subcategory_totals(self._market)

    @cached_property
    def _top_subcats(self) -> DataFrame:
        return subcategory.top_subcategories(self._subcat_totals, self.k_subcategories)

    @cached_property
    def _subcat_daily(self) -> DataFrame:
        return subcategory.subcategory_daily_units(self.ctx, self.cube, self._top_subcats)

    @cached_property
    def _subcat_volume(self) -> DataFrame:
        return subcategory.subcategory_volume(self._subcat_daily)

    @cached_property
    def _subcat_brand_volume(self) -> DataFrame:
        return subcategory.subcategory_brand_volume(self._market, self._top_subcats)

    @cached_property
    def _subcat_brand_share(self) -> DataFrame:
        return subcategory.subcategory_brand_share(self._subcat_brand_volume, self._subcat_volume)

    @cached_property
    def _category_share(self) -> DataFrame:
        return brand.category_volume_share(self.ctx, self._totals)

    @cached_property
    def _subcat_share(self) -> DataFrame:
        return subcategory.subcategory_share(self._subcat_totals)

    def top_subcategories(self) -> DataFrame:
        return self.fan_out(self._top_subcats)

    def subcategory_daily_units(self) -> DataFrame:
        return self.fan_out(self._subcat_daily)

    def subcategory_volume(self) -> DataFrame:
        return self.fan_out(self._subcat_volume)

    def subcategory_brand_volume(self) -> DataFrame:
        return self.fan_out(self._subcat_brand_volume)

    def subcategory_brand_share(self) -> DataFrame:
        return self.fan_out(self._subcat_brand_share)

    def subcategory_top_brands(self) -> DataFrame:
        return self.fan_out(
            subcategory.subcategory_top_brands(self._subcat_brand_share, self.k_brands)
        )

    def category_volume_share(self) -> DataFrame:
        return self.fan_out(self._category_share)

    def subcategory_share(self) -> DataFrame:
        return self.fan_out(self._subcat_share)

    def subcategory_waterfall(self) -> DataFrame:
        return self.fan_out(
            subcategory.subcategory_waterfall(
                self._subcat_share, self._subcat_volume, self._category_share
            )
        )

    def subcategory_scorecard(self) -> DataFrame:
        return self.fan_out(subcategory.subcategory_scorecard(self._terms, self._top_subcats))

    # ------------------------------------------------------------------
    # product section
    # ------------------------------------------------------------------
    @cached_property
    def _products(self) -> DataFrame:
        """The products of each slice, numbered: read by the ranks and to name them."""
        return self._store(product.numbered_products(cube.catalog_products(self._catalog, ["sku_title", "brand"])))

    @cached_property
    def _ranks(self) -> DataFrame:
        numbers = self._products.select(*scope.SLICE, "sku", "product", "brand", "copies")
        units = cube.sku_summary(self._signatures, self._product_days, numbers, cube.RANKED)
        return product.sku_sales_rank(product.ranked_products(units))

    @cached_property
    def _top(self) -> DataFrame:
        prefixes = product.domain_prefixes(self.ctx, self.tables.channel_country_domain_mapping)
        # At most five rows per request, read by every product output: store once.
        ranks = leaders.brand_leaders(self.ctx, self._product_days, self._products, self.k_products)
        own_top = product.with_names(ranks, self._products)
        return self._store(product.top_products(own_top, prefixes))

    @cached_property
    def _pairs(self) -> DataFrame:
        """The listed competitors of the top products."""
        tops = self._top.select("request_id", F.col("sku").alias("asin"))
        return scope.competitors_of(self.ctx, self.tables.comp_sku_list_month_level, tops)

    @cached_property
    def _sku_totals(self) -> DataFrame:
        """Per-sku totals of the top products and of their listed competitors only."""
        targets = self._pairs.select("request_id", F.col("prod_target").alias("sku"))
        needed = self.ctx.join(self._top.select("request_id", "sku").unionByName(targets).distinct(), "request_id")
        return self._store(cube.product_totals(needed, self._held_days, self._catalog))

    @cached_property
    def _competitors(self) -> DataFrame:
        return product.competitor_impressions(self._top, self._pairs, self._sku_totals)

    @cached_property
    def _visibility(self) -> DataFrame:
        return product.relative_visibility(self._competitors)

    @cached_property
    def _price(self) -> DataFrame:
        return product.price_and_rating(self._top, self._sku_totals)

    @cached_property
    def _oos(self) -> DataFrame:
        return product.out_of_stock_rate(self._top, self._sku_totals)

    @cached_property
    def _reviews(self) -> DataFrame:
        return product.review_snapshot(self._top, self._sku_totals)

    @cached_property
    def _buybox(self) -> DataFrame:
        return product.buybox_counts(self._top, self._sku_totals)

    @cached_property
    def _scorecard(self) -> DataFrame:
        return product.product_scorecard(
            self._top, self._price, self._oos, self._reviews, self._buybox, self._visibility
        )

    def sku_sales_rank(self) -> DataFrame:
        # Requests travel with the ranks as arrays, and rows are repeated last.
        groups = scope.request_groups(self.fan_out(self._request_sigs), ["sig_id"])
        named = product.with_names(self._ranks.join(groups, "sig_id"), self._products)
        return scope.repeated(named).select("request_id", "sku_title", "brand", "sku", "curr_upd", "curr_bsr", "prev_bsr")

    def top_products(self) -> DataFrame:
        return self.fan_out(self._top)

    def competitor_impressions(self) -> DataFrame:
        return self.fan_out(self._competitors)

    def relative_visibility(self) -> DataFrame:
        return self.fan_out(self._visibility)

    def relative_visibility_paid_baseline(self) -> DataFrame:
        return self.fan_out(product.relative_visibility(self._competitors, paid_baseline="paid"))

    def preferred_seller_names(self) -> DataFrame:
        return self._sellers

    def buybox_seller_type(self) -> DataFrame:
        facts = scope.for_requests_of_day(self.facts_by_slice, self._every_request(), scope.SLICE)
        return product.buybox_seller_type(facts)

    def buybox_counts(self) -> DataFrame:
        return self.fan_out(self._buybox)

    def price_and_rating(self) -> DataFrame:
        return self.fan_out(self._price)

    def out_of_stock_rate(self) -> DataFrame:
        return self.fan_out(self._oos)

    def review_snapshot(self) -> DataFrame:
        return self.fan_out(self._reviews)

    def product_scorecard(self) -> DataFrame:
        return self.fan_out(self._scorecard)

    def channel_details(self) -> DataFrame:
        return self.fan_out(product.channel_details(self.ctx, self.tables.channel_master))
