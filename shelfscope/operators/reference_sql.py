"""Reference SQL (DuckDB dialect) for the report queries.

Each constant states, in plain multi-step SQL over the input tables
registered as views under their own names, what one report query returns.
The tests run them in DuckDB and compare the results with the Spark plans,
which are fused and pre-aggregated very differently; agreement of the two
is the check.

Rounding is written with integers so that it is exact in DuckDB as well:
``pct`` counts hundredths as ``(20000 |n| + |d|) // (2 |d|)``, and money is
turned into whole cents first.  The impression-weighted scorecards average
quotients, which have no integer form; they are computed in doubles and the
tests compare them within a cent.
"""

from __future__ import annotations


def _pct(n: str, d: str, money: bool = False) -> str:
    """100 * n / d rounded half away from zero to 2 places; 0 for NULL or 0 divisor."""
    scale = "100" if money else "1"
    big_n = f"CAST(({n}) * {scale} AS HUGEINT)"
    big_d = f"CAST(({d}) * {scale} AS HUGEINT)"
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL OR ({d}) = 0 THEN CAST(0 AS DECIMAL(15,2)) "
        f"ELSE CAST(CAST(sign({big_n}) * sign({big_d}) * "
        f"((20000 * abs({big_n}) + abs({big_d})) // (2 * abs({big_d}))) AS DECIMAL(18,0)) * 0.01 "
        f"AS DECIMAL(15,2)) END)"
    )


def _wavg(x: str, w: str) -> str:
    """sum(x * w) / sum(w) in doubles, rounded half up to 2 places; 0 without weight."""
    return (
        f"(CASE WHEN sum({w}) IS NULL OR sum({w}) = 0 THEN CAST(0 AS DECIMAL(15,2)) "
        f"ELSE CAST(floor(sum(CAST({x} AS DOUBLE) * {w}) / sum({w}) * 100 + 0.5 + 1e-9) / 100 "
        f"AS DECIMAL(15,2)) END)"
    )


def _mean_places(total_units: str, count: str, places_scale: int, out: str) -> str:
    """Mean of non-negative values given as whole units of 10^-places, rounded half up."""
    return (
        f"(CASE WHEN ({count}) > 0 THEN CAST(CAST((2 * ({total_units}) + ({count})) // (2 * ({count})) "
        f"AS DECIMAL(18,0)) / {places_scale} AS {out}) END)"
    )


# Shared steps: request periods, per-request scoping and the request's facts.
BASE = """
req AS (
  SELECT r.request_id, r.client_id, r.channel_id, r.category AS req_category,
         r.brand AS req_brand, r.as_of, r.period_start, lower(c.country) AS country,
         CAST(r.as_of - 28 AS DATE) AS window_start,
         greatest(r.period_start, CAST(r.as_of - 28 AS DATE)) AS cur_start,
         r.as_of AS cur_end,
         greatest(CAST(r.period_start - 7 AS DATE), CAST(r.as_of - 28 AS DATE)) AS prev_start,
         least(CAST(r.period_start - 1 AS DATE), r.as_of) AS prev_end
  FROM report_requests r LEFT JOIN client_master c ON c.id = r.client_id
),
dm AS (
  SELECT q.request_id, s.sku, s.channel_id, s.crawl_date, s.dq_score, s.visibility_score,
         s.availability_score, s.buyability_score, s.pricing_score,
         coalesce(s.organic_impressions, 0) AS organic_impressions,
         coalesce(s.paid_impressions, 0) AS paid_impressions,
         coalesce(s.overall_impressions, 0) AS overall_impressions,
         coalesce(s.upd, 0) AS upd, coalesce(s.price, 0) AS price,
         coalesce(s.revenue, 0) AS revenue, s.bsr_2, s.availability, s.rating,
         coalesce(s.rating_count, 0) AS rating_count, s.buybox, s.review
  FROM req q JOIN sku_analytics s
    ON s.client_id = q.client_id AND s.channel_id = q.channel_id
   AND s.crawl_date BETWEEN q.window_start AND q.as_of
),
cc AS (
  SELECT q.request_id, p.client_id, p.channel_id, p.channel_sku_id, p.sku_title, p.category,
         p.sub_category
  FROM req q JOIN pfm_vcm_master p
    ON p.client_id = q.client_id AND p.channel_id = q.channel_id
   AND lower(p.country_code) = q.country AND lower(p.category) = q.req_category
),
bm AS (
  SELECT q.request_id, m.channel_sku_id, m.channel_id, trim(lower(m.brand)) AS brand
  FROM req q JOIN client_level_brand_sku_mapping m
    ON m.client_id = q.client_id AND m.channel_id = q.channel_id
),
bc AS (
  SELECT cc.request_id, cc.client_id, cc.channel_id, cc.channel_sku_id, cc.sku_title,
         cc.category, cc.sub_category, bm.brand
  FROM cc JOIN bm ON bm.request_id = cc.request_id AND bm.channel_sku_id = cc.channel_sku_id
                 AND bm.channel_id = cc.channel_id
),
facts AS (
  SELECT dm.request_id, bc.sku_title, bc.category, bc.sub_category, bc.brand, dm.sku,
         dm.channel_id, dm.crawl_date, dm.dq_score, dm.visibility_score, dm.availability_score,
         dm.buyability_score, dm.pricing_score, dm.organic_impressions, dm.paid_impressions,
         dm.overall_impressions, dm.upd AS unit_per_day, dm.price, dm.revenue, dm.bsr_2,
         dm.availability, dm.rating, dm.rating_count, dm.buybox, dm.review
  FROM dm JOIN bc ON bc.request_id = dm.request_id AND bc.channel_sku_id = dm.sku
                 AND bc.channel_id = dm.channel_id
),
fp AS (
  SELECT f.*, q.req_brand, q.req_category, q.as_of, q.period_start,
         f.crawl_date BETWEEN q.cur_start AND q.cur_end AS is_cur,
         f.crawl_date BETWEEN q.prev_start AND q.prev_end AS is_prev,
         coalesce(f.brand = q.req_brand, false) AS own
  FROM facts f JOIN req q USING (request_id)
),
bdt AS (
  SELECT request_id, crawl_date, brand, sum(unit_per_day) AS day_upd,
         sum(overall_impressions) AS day_impressions
  FROM facts GROUP BY ALL
),
cdt AS (
  SELECT request_id, crawl_date, sum(unit_per_day) AS total_units,
         sum(overall_impressions) AS total_impressions
  FROM facts GROUP BY ALL
),
rivals_units AS (
  SELECT * FROM (
    SELECT fp.request_id, fp.brand,
           CAST(dense_rank() OVER (PARTITION BY fp.request_id ORDER BY sum(fp.unit_per_day) DESC) AS BIGINT) AS ranks
    FROM fp WHERE fp.brand IS NOT NULL AND fp.brand <> fp.req_brand
    GROUP BY fp.request_id, fp.brand) WHERE ranks <= 3
),
rivals_impr AS (
  SELECT * FROM (
    SELECT fp.request_id, fp.brand,
           CAST(dense_rank() OVER (PARTITION BY fp.request_id ORDER BY sum(fp.overall_impressions) DESC) AS BIGINT) AS ranks
    FROM fp WHERE fp.brand IS NOT NULL AND fp.brand <> fp.req_brand
    GROUP BY fp.request_id, fp.brand) WHERE ranks <= 3
),
growth_base AS (
  SELECT b.request_id, q.req_category AS category, b.brand,
         coalesce(sum(b.day_upd) FILTER (WHERE b.crawl_date BETWEEN q.cur_start AND q.cur_end), 0) AS cur_u,
         coalesce(sum(b.day_upd) FILTER (WHERE b.crawl_date BETWEEN q.prev_start AND q.prev_end), 0) AS prev_u,
         count(*) FILTER (WHERE b.crawl_date BETWEEN q.cur_start AND q.cur_end) AS cur_n,
         count(*) FILTER (WHERE b.crawl_date BETWEEN q.prev_start AND q.prev_end) AS prev_n
  FROM bdt b JOIN req q USING (request_id)
  WHERE b.brand = q.req_brand
     OR b.brand IN (SELECT r.brand FROM rivals_units r WHERE r.request_id = b.request_id)
  GROUP BY ALL
),
growth AS (
  SELECT request_id, category, brand, CAST(cur_u AS BIGINT) AS current_upd,
         CAST(prev_u AS BIGINT) AS prev_upd,
         CASE WHEN cur_n = 0 OR prev_n = 0 THEN CAST(0 AS DECIMAL(15,2))
              ELSE """ + _pct("cur_u - prev_u", "prev_u") + """ END AS brand_change
  FROM growth_base
),
residual AS (
  SELECT q.request_id, q.req_category AS category, 'others' AS brand,
         CAST(0 - (SELECT sum(g.brand_change) FROM growth g WHERE g.request_id = q.request_id)
              AS DECIMAL(15,2)) AS ms_others
  FROM req q
),
sps AS (
  SELECT request_id, sku, sub_category,
         coalesce(avg(dq_score) FILTER (WHERE is_cur), 0) AS c_dq,
         coalesce(avg(dq_score) FILTER (WHERE is_prev), 0) AS p_dq,
         coalesce(sum(organic_impressions) FILTER (WHERE is_cur), 0) AS c_org,
         coalesce(sum(organic_impressions) FILTER (WHERE is_prev), 0) AS p_org,
         coalesce(sum(paid_impressions) FILTER (WHERE is_cur), 0) AS c_paid,
         coalesce(sum(paid_impressions) FILTER (WHERE is_prev), 0) AS p_paid,
         coalesce(avg(visibility_score) FILTER (WHERE is_cur), 0) AS c_vis,
         coalesce(avg(visibility_score) FILTER (WHERE is_prev), 0) AS p_vis,
         coalesce(avg(availability_score) FILTER (WHERE is_cur), 0) AS c_av,
         coalesce(avg(availability_score) FILTER (WHERE is_prev), 0) AS p_av,
         coalesce(avg(buyability_score) FILTER (WHERE is_cur), 0) AS c_buy,
         coalesce(avg(buyability_score) FILTER (WHERE is_prev), 0) AS p_buy,
         coalesce(avg(pricing_score) FILTER (WHERE is_cur), 0) AS c_pr,
         coalesce(avg(pricing_score) FILTER (WHERE is_prev), 0) AS p_pr
  FROM fp WHERE brand = req_brand GROUP BY ALL
),
subcat_totals AS (
  SELECT request_id, sub_category,
         sum(unit_per_day) FILTER (WHERE is_cur AND own) AS own_cur,
         sum(unit_per_day) FILTER (WHERE is_cur) AS all_cur,
         sum(unit_per_day) FILTER (WHERE is_prev AND own) AS own_prev,
         sum(unit_per_day) FILTER (WHERE is_prev) AS all_prev
  FROM fp GROUP BY ALL
),
top_subcats AS (
  SELECT request_id, sub_category, curr_vol, curr_ms_share, prev_ms_share, total_subcat_upd FROM (
    SELECT request_id, sub_category, CAST(coalesce(own_cur, 0) AS BIGINT) AS curr_vol,
           """ + _pct("own_cur", "all_cur") + """ AS curr_ms_share,
           """ + _pct("own_prev", "all_prev") + """ AS prev_ms_share,
           CAST(coalesce(all_cur, 0) AS BIGINT) AS total_subcat_upd,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY coalesce(own_cur, 0) DESC, sub_category ASC NULLS LAST) AS n
    FROM subcat_totals) WHERE n <= 3
),
subcat_daily AS (
  SELECT fp.request_id, fp.crawl_date, fp.sub_category, sum(fp.unit_per_day) AS day_upd
  FROM fp JOIN top_subcats t ON t.request_id = fp.request_id AND t.sub_category = fp.sub_category
  WHERE fp.is_cur GROUP BY ALL
),
subcat_volume AS (
  SELECT request_id, sub_category, sum(day_upd) AS sub_cat_vol FROM subcat_daily GROUP BY ALL
),
subcat_brand_volume AS (
  SELECT fp.request_id, fp.brand, fp.sub_category, sum(fp.unit_per_day) AS brand_vol
  FROM fp JOIN top_subcats t ON t.request_id = fp.request_id AND t.sub_category = fp.sub_category
  WHERE fp.is_cur GROUP BY ALL
),
subcat_brand_share AS (
  SELECT b.request_id, b.brand, b.sub_category,
         """ + _pct("b.brand_vol", "v.sub_cat_vol") + """ AS sub_cat_brand_percent
  FROM subcat_brand_volume b JOIN subcat_volume v
    ON v.request_id = b.request_id AND v.sub_category = b.sub_category
),
cat_share AS (
  SELECT q.request_id,
         """ + _pct("t.own_cur", "t.all_cur") + """ AS cat_curr_value,
         """ + _pct("t.own_prev", "t.all_prev") + """ AS cat_prev_value
  FROM req q LEFT JOIN (
    SELECT request_id,
           sum(unit_per_day) FILTER (WHERE is_cur AND own) AS own_cur,
           sum(unit_per_day) FILTER (WHERE is_cur) AS all_cur,
           sum(unit_per_day) FILTER (WHERE is_prev AND own) AS own_prev,
           sum(unit_per_day) FILTER (WHERE is_prev) AS all_prev
    FROM fp GROUP BY request_id) t USING (request_id)
),
subcat_share AS (
  SELECT request_id, sub_category,
         """ + _pct("own_cur", "all_cur") + """ AS subcat_curr_value,
         """ + _pct("own_prev", "all_prev") + """ AS subcat_prev_value
  FROM subcat_totals
),
ranked_groups AS (
  SELECT fp.request_id, fp.req_brand, fp.sku_title, fp.brand, fp.sku,
         coalesce(sum(fp.unit_per_day) FILTER (WHERE fp.is_cur), 0) AS curr_upd,
         coalesce(sum(fp.unit_per_day) FILTER (WHERE fp.is_prev), 0) AS prev_upd
  FROM fp WHERE fp.bsr_2 IS NOT NULL GROUP BY ALL
),
sales_rank AS (
  SELECT request_id, req_brand, sku_title, brand, sku, CAST(curr_upd AS BIGINT) AS curr_upd,
         row_number() OVER (PARTITION BY request_id ORDER BY curr_upd DESC, sku ASC NULLS FIRST,
                            sku_title ASC NULLS FIRST, brand ASC NULLS FIRST) AS curr_bsr,
         row_number() OVER (PARTITION BY request_id ORDER BY prev_upd DESC, sku ASC NULLS FIRST,
                            sku_title ASC NULLS FIRST, brand ASC NULLS FIRST) AS prev_bsr
  FROM ranked_groups
),
domains AS (
  SELECT channel_id, lower(country_code) AS country, count(*) AS n, min(url_format) AS url_format
  FROM channel_country_domain_mapping GROUP BY ALL
),
top_products AS (
  SELECT s.request_id, s.sku_title, s.brand, s.sku, s.curr_bsr, s.prev_bsr,
         coalesce(d.url_format, '') || s.sku || '/' AS sku_url
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY curr_bsr) AS n
        FROM sales_rank WHERE brand = req_brand) s
  JOIN req q USING (request_id)
  LEFT JOIN domains d ON d.channel_id = q.channel_id AND d.country = q.country
  WHERE s.n <= 5 AND coalesce(d.n, 0) <= 1
),
comp_set AS (
  SELECT q.request_id, c.client_id, c.channel_id, c.asin, c.prod_target, c.type
  FROM req q JOIN comp_sku_list_month_level c
    ON c.client_id = q.client_id AND c.channel_id = q.channel_id
   AND lower(c.country_code) = q.country AND c.year = year(q.period_start)
   AND c.month = month(q.period_start)
),
comp_impr AS (
  SELECT t.request_id, t.sku, fp.sku AS comp_sku, c.type,
         CAST(coalesce(sum(fp.organic_impressions) FILTER (WHERE fp.is_cur), 0) AS BIGINT) AS curr_org_impr,
         CAST(coalesce(sum(fp.organic_impressions) FILTER (WHERE fp.is_prev), 0) AS BIGINT) AS prev_org_impr,
         CAST(coalesce(sum(fp.paid_impressions) FILTER (WHERE fp.is_cur), 0) AS BIGINT) AS curr_paid_impr,
         CAST(coalesce(sum(fp.paid_impressions) FILTER (WHERE fp.is_prev), 0) AS BIGINT) AS prev_paid_impr
  FROM top_products t
  JOIN comp_set c ON c.request_id = t.request_id AND c.asin = t.sku
  JOIN fp ON fp.request_id = t.request_id AND fp.sku = c.prod_target
  GROUP BY ALL
),
visibility_max AS (
  SELECT *, max(curr_org_impr) OVER w AS mc, max(prev_org_impr) OVER w AS mp,
         max(curr_paid_impr) OVER w AS mcp, max(prev_paid_impr) OVER w AS mpp
  FROM comp_impr WINDOW w AS (PARTITION BY request_id, sku)
),
visibility AS (
  SELECT DISTINCT request_id, sku,
         """ + _pct("curr_org_impr", "mc") + """ AS curr_org_impr,
         """ + _pct("prev_org_impr", "mp") + """ AS prev_org_impr,
         """ + _pct("curr_paid_impr", "mc") + """ AS curr_paid_impr,
         """ + _pct("prev_paid_impr", "mp") + """ AS prev_paid_impr
  FROM visibility_max WHERE type = 'S'
),
sellers AS (
  SELECT DISTINCT client_id, trim(lower(k)) AS seller
  FROM (SELECT client_id, unnest(json_keys(seller_details)) AS k
        FROM preferred_sellers
        WHERE CASE WHEN json_valid(seller_details) THEN json_type(seller_details) END = 'OBJECT')
),
bb_type AS (
  SELECT fp.request_id, fp.sku, fp.crawl_date, fp.is_cur, fp.is_prev,
         CASE WHEN EXISTS (SELECT 1 FROM sellers s WHERE s.client_id = q.client_id
                           AND s.seller = trim(lower(fp.buybox))) THEN 'a' ELSE 'u' END AS bb_type
  FROM fp JOIN req q USING (request_id) WHERE fp.buybox IS NOT NULL
),
top_skus AS (
  SELECT request_id, sku, count(*) AS top_rows FROM top_products GROUP BY ALL
),
sku_stats AS (
  SELECT t.request_id, t.sku, t.top_rows,
         sum(CAST(fp.rating * 10 AS BIGINT)) AS rating_tenths, count(fp.rating) AS rating_n,
         sum(CAST(fp.price * 100 AS BIGINT)) FILTER (WHERE fp.is_cur) AS cur_cents,
         count(fp.sku) FILTER (WHERE fp.is_cur) AS cur_n,
         sum(CAST(fp.price * 100 AS BIGINT)) FILTER (WHERE fp.is_prev) AS prev_cents,
         count(fp.sku) FILTER (WHERE fp.is_prev) AS prev_n,
         count(fp.sku) FILTER (WHERE fp.is_cur AND fp.availability = 'unavailable') AS cur_unavail,
         count(fp.availability) FILTER (WHERE fp.is_cur) AS cur_known,
         count(fp.sku) FILTER (WHERE fp.is_prev AND fp.availability = 'unavailable') AS prev_unavail,
         count(fp.availability) FILTER (WHERE fp.is_prev) AS prev_known,
         max(fp.rating_count) FILTER (WHERE fp.crawl_date = fp.as_of) AS latest_review,
         max(fp.rating_count) FILTER (WHERE fp.crawl_date = fp.period_start - 1) AS prev_review
  FROM top_skus t LEFT JOIN fp ON fp.request_id = t.request_id AND fp.sku = t.sku
  GROUP BY ALL
),
price_rating AS (
  SELECT request_id, sku,
         coalesce(""" + _mean_places("rating_tenths", "rating_n", 10, "DECIMAL(15,1)") + """, 0) AS rating,
         coalesce(""" + _mean_places("cur_cents", "cur_n", 100, "DECIMAL(15,2)") + """, 0) AS curr_lates_price,
         CASE WHEN prev_cents <> 0 THEN """ + _mean_places("prev_cents", "prev_n", 100, "DECIMAL(15,2)") + """ END AS prev_lates_price
  FROM sku_stats
),
oos AS (
  SELECT request_id, sku,
         """ + _pct("cur_unavail", "cur_known") + """ AS curr_oos,
         """ + _pct("prev_unavail", "prev_known") + """ AS prev_oos
  FROM sku_stats
),
reviews AS (
  SELECT request_id, sku, CAST(latest_review AS BIGINT) AS latest_review,
         CAST(prev_review AS BIGINT) AS prev_review
  FROM sku_stats
),
bb_counts AS (
  SELECT t.request_id, t.sku,
         CAST(t.top_rows * count(*) FILTER (WHERE b.is_cur AND b.bb_type = 'a') AS BIGINT) AS bb_curr_authorized,
         CAST(t.top_rows * count(*) FILTER (WHERE b.is_prev AND b.bb_type = 'a') AS BIGINT) AS bb_prev_authorized,
         CAST(t.top_rows * count(*) FILTER (WHERE b.is_cur) AS BIGINT) AS bb_curr_tot,
         CAST(t.top_rows * count(*) FILTER (WHERE b.is_prev) AS BIGINT) AS bb_prev_tot
  FROM top_skus t LEFT JOIN bb_type b ON b.request_id = t.request_id AND b.sku = t.sku
  GROUP BY t.request_id, t.sku, t.top_rows
)
"""


def _query(select: str) -> str:
    return "WITH " + BASE.strip() + "\n" + select.strip() + "\n"


REQUEST_PERIODS_SQL = _query(
    "SELECT request_id, country, window_start, cur_start, cur_end, prev_start, prev_end FROM req"
)
DAILY_METRICS_SQL = _query("SELECT * FROM dm")
CATEGORY_CATALOG_SQL = _query("SELECT * FROM cc")
BRAND_MAP_SQL = _query("SELECT * FROM bm")
COMPETITOR_SET_SQL = _query("SELECT * FROM comp_set")
BRANDED_CATALOG_SQL = _query("SELECT * FROM bc")
SKU_DAY_FACTS_SQL = _query("SELECT * FROM facts")

MARKET_SHARE_SQL = _query(
    """
SELECT q.request_id,
       """ + _pct("t.own_cur_rev", "t.all_cur_rev", money=True) + """ AS curr_ms_value,
       """ + _pct("t.own_prev_rev", "t.all_prev_rev", money=True) + """ AS prev_ms_value,
       """ + _pct("t.own_cur_u", "t.all_cur_u") + """ AS curr_ms_vol,
       """ + _pct("t.own_prev_u", "t.all_prev_u") + """ AS prev_ms_vol
FROM req q LEFT JOIN (
  SELECT request_id,
         sum(revenue) FILTER (WHERE is_cur AND own) AS own_cur_rev,
         sum(revenue) FILTER (WHERE is_cur) AS all_cur_rev,
         sum(revenue) FILTER (WHERE is_prev AND own) AS own_prev_rev,
         sum(revenue) FILTER (WHERE is_prev) AS all_prev_rev,
         sum(unit_per_day) FILTER (WHERE is_cur AND own) AS own_cur_u,
         sum(unit_per_day) FILTER (WHERE is_cur) AS all_cur_u,
         sum(unit_per_day) FILTER (WHERE is_prev AND own) AS own_prev_u,
         sum(unit_per_day) FILTER (WHERE is_prev) AS all_prev_u
  FROM fp GROUP BY request_id) t USING (request_id)
"""
)

SHARE_OF_VOICE_SQL = _query(
    """
SELECT q.request_id,
       """ + _pct("t.own_cur_p", "t.all_cur_p") + """ AS curr_paid_sov,
       """ + _pct("t.own_cur_o", "t.all_cur_o") + """ AS curr_org_sov,
       """ + _pct("t.own_prev_p", "t.all_prev_p") + """ AS prev_paid_sov,
       """ + _pct("t.own_prev_o", "t.all_prev_o") + """ AS prev_org_sov
FROM req q LEFT JOIN (
  SELECT request_id,
         sum(paid_impressions) FILTER (WHERE is_cur AND own) AS own_cur_p,
         sum(paid_impressions) FILTER (WHERE is_cur) AS all_cur_p,
         sum(paid_impressions) FILTER (WHERE is_prev AND own) AS own_prev_p,
         sum(paid_impressions) FILTER (WHERE is_prev) AS all_prev_p,
         sum(organic_impressions) FILTER (WHERE is_cur AND own) AS own_cur_o,
         sum(organic_impressions) FILTER (WHERE is_cur) AS all_cur_o,
         sum(organic_impressions) FILTER (WHERE is_prev AND own) AS own_prev_o,
         sum(organic_impressions) FILTER (WHERE is_prev) AS all_prev_o
  FROM fp GROUP BY request_id) t USING (request_id)
"""
)

TOP_RIVALS_BY_UNITS_SQL = _query("SELECT * FROM rivals_units")
TOP_RIVALS_BY_IMPRESSIONS_SQL = _query("SELECT * FROM rivals_impr")
CATEGORY_DAILY_TOTALS_SQL = _query("SELECT * FROM cdt")
BRAND_DAILY_TOTALS_SQL = _query("SELECT * FROM bdt")

UNITS_TREND_SQL = _query(
    """
SELECT b.request_id, b.crawl_date, b.brand, b.day_upd, c.total_units
FROM bdt b JOIN req q USING (request_id)
JOIN cdt c ON c.request_id = b.request_id AND c.crawl_date = b.crawl_date
WHERE b.crawl_date BETWEEN q.cur_start AND q.cur_end
  AND (b.brand = q.req_brand
       OR b.brand IN (SELECT r.brand FROM rivals_units r WHERE r.request_id = b.request_id))
"""
)

IMPRESSIONS_TREND_SQL = _query(
    """
SELECT b.request_id, b.crawl_date, b.brand, b.day_impressions, c.total_impressions
FROM bdt b JOIN req q USING (request_id)
JOIN cdt c ON c.request_id = b.request_id AND c.crawl_date = b.crawl_date
WHERE b.crawl_date BETWEEN q.cur_start AND q.cur_end
  AND (b.brand = q.req_brand
       OR b.brand IN (SELECT r.brand FROM rivals_impr r WHERE r.request_id = b.request_id))
"""
)

BRAND_GROWTH_SQL = _query("SELECT * FROM growth")
GROWTH_RESIDUAL_SQL = _query("SELECT * FROM residual")
BRAND_WATERFALL_SQL = _query(
    """
SELECT g.request_id, 100 AS cat_curr_value, 100 AS cat_prev_value, g.brand, g.brand_change,
       'others' AS other_brands, r.ms_others
FROM growth g JOIN residual r USING (request_id)
"""
)

SKU_PERIOD_SCORES_SQL = _query(
    """
SELECT request_id, sku, sub_category,
       CAST(c_dq AS DOUBLE) AS curr_avg_dq, CAST(p_dq AS DOUBLE) AS prev_avg_dq,
       CAST(c_org AS BIGINT) AS curr_avg_org_impr, CAST(p_org AS BIGINT) AS prev_avg_org_impr,
       CAST(c_paid AS BIGINT) AS curr_avg_paid_impr, CAST(p_paid AS BIGINT) AS prev_avg_paid_impr,
       CAST(c_vis AS DOUBLE) AS curr_avg_visibility_score,
       CAST(p_vis AS DOUBLE) AS prev_avg_visibility_score,
       CAST(c_av AS DOUBLE) AS curr_avg_availability_score,
       CAST(p_av AS DOUBLE) AS prev_avg_availability_score,
       CAST(c_buy AS DOUBLE) AS curr_avg_buyability_score,
       CAST(p_buy AS DOUBLE) AS prev_avg_buyability_score,
       CAST(c_pr AS DOUBLE) AS curr_avg_pricing_score,
       CAST(p_pr AS DOUBLE) AS prev_avg_pricing_score
FROM sps
"""
)

_SCORECARD = (
    _wavg("c_dq", "c_org") + " AS curr_dq_score, "
    + _wavg("p_dq", "p_org") + " AS prev_dq, "
    + _wavg("c_vis", "c_org") + " AS curr_visibility_score, "
    + _wavg("p_vis", "p_org") + " AS prev_visibility_score, "
    + _wavg("c_av", "c_org") + " AS curr_availability, "
    + _wavg("p_av", "p_org") + " AS prev_availability, "
    + _wavg("c_buy", "c_org") + " AS curr_buyability, "
    + _wavg("p_buy", "p_org") + " AS prev_buyability, "
    + _wavg("c_pr", "c_org") + " AS curr_pricing, "
    + _wavg("p_pr", "p_org") + " AS prev_pricing"
)

BRAND_SCORECARD_SQL = _query(
    "SELECT q.request_id, " + _SCORECARD + " FROM req q LEFT JOIN sps USING (request_id) "
    "GROUP BY q.request_id"
)

TOP_SUBCATEGORIES_SQL = _query("SELECT * FROM top_subcats")
SUBCATEGORY_DAILY_UNITS_SQL = _query("SELECT * FROM subcat_daily")
SUBCATEGORY_VOLUME_SQL = _query("SELECT * FROM subcat_volume")
SUBCATEGORY_BRAND_VOLUME_SQL = _query("SELECT * FROM subcat_brand_volume")
SUBCATEGORY_BRAND_SHARE_SQL = _query("SELECT * FROM subcat_brand_share")
SUBCATEGORY_TOP_BRANDS_SQL = _query(
    """
SELECT * FROM (
  SELECT request_id, brand, sub_category, sub_cat_brand_percent,
         CAST(dense_rank() OVER (PARTITION BY request_id, sub_category
                                 ORDER BY sub_cat_brand_percent DESC) AS BIGINT) AS brand_rank
  FROM subcat_brand_share) WHERE brand_rank <= 5
"""
)
CATEGORY_VOLUME_SHARE_SQL = _query("SELECT * FROM cat_share")
SUBCATEGORY_SHARE_SQL = _query("SELECT * FROM subcat_share")
SUBCATEGORY_WATERFALL_SQL = _query(
    """
SELECT s.request_id, c.cat_curr_value, c.cat_prev_value, s.sub_category, s.subcat_curr_value,
       s.subcat_prev_value
FROM subcat_share s JOIN cat_share c USING (request_id)
WHERE EXISTS (SELECT 1 FROM subcat_volume v
              WHERE v.request_id = s.request_id AND v.sub_category = s.sub_category)
"""
)
SUBCATEGORY_SCORECARD_SQL = _query(
    "SELECT s.request_id, s.sub_category, " + _SCORECARD + " FROM sps s "
    "JOIN top_subcats t ON t.request_id = s.request_id AND t.sub_category = s.sub_category "
    "GROUP BY s.request_id, s.sub_category"
)

SKU_SALES_RANK_SQL = _query(
    "SELECT request_id, sku_title, brand, sku, curr_upd, curr_bsr, prev_bsr FROM sales_rank"
)
TOP_PRODUCTS_SQL = _query("SELECT * FROM top_products")
COMPETITOR_IMPRESSIONS_SQL = _query("SELECT * FROM comp_impr")
RELATIVE_VISIBILITY_SQL = _query("SELECT * FROM visibility")
RELATIVE_VISIBILITY_PAID_BASELINE_SQL = _query(
    """
SELECT DISTINCT request_id, sku,
       """ + _pct("curr_org_impr", "mc") + """ AS curr_org_impr,
       """ + _pct("prev_org_impr", "mp") + """ AS prev_org_impr,
       """ + _pct("curr_paid_impr", "mcp") + """ AS curr_paid_impr,
       """ + _pct("prev_paid_impr", "mpp") + """ AS prev_paid_impr
FROM visibility_max WHERE type = 'S'
"""
)
PREFERRED_SELLER_NAMES_SQL = _query("SELECT * FROM sellers")
BUYBOX_SELLER_TYPE_SQL = _query("SELECT request_id, sku, crawl_date, bb_type FROM bb_type")
BUYBOX_COUNTS_SQL = _query("SELECT * FROM bb_counts")
PRICE_AND_RATING_SQL = _query("SELECT * FROM price_rating")
OUT_OF_STOCK_RATE_SQL = _query("SELECT * FROM oos")
REVIEW_SNAPSHOT_SQL = _query("SELECT * FROM reviews")
PRODUCT_SCORECARD_SQL = _query(
    """
SELECT t.request_id, t.sku_title, t.sku, t.curr_bsr, t.prev_bsr, t.sku_url, p.rating,
       p.curr_lates_price, p.prev_lates_price, o.curr_oos, o.prev_oos, r.latest_review,
       r.prev_review, v.curr_org_impr, v.prev_org_impr, v.curr_paid_impr, v.prev_paid_impr,
       b.bb_curr_authorized, b.bb_prev_authorized, b.bb_curr_tot, b.bb_prev_tot
FROM top_products t
LEFT JOIN price_rating p USING (request_id, sku)
LEFT JOIN oos o USING (request_id, sku)
LEFT JOIN reviews r USING (request_id, sku)
LEFT JOIN bb_counts b USING (request_id, sku)
LEFT JOIN visibility v USING (request_id, sku)
"""
)
CHANNEL_DETAILS_SQL = _query(
    "SELECT q.request_id, c.id, c.name FROM req q JOIN channel_master c ON c.id = q.channel_id"
)

VALIDATE_REPORT_INPUTS_SQL = """
SELECT 'duplicate_client' AS rule, CAST(id AS VARCHAR) AS item, 'client_master' AS table_name,
       CAST(NULL AS BIGINT) AS request_id
FROM client_master GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_domain', CAST(channel_id AS VARCHAR) || '|' || lower(country_code),
       'channel_country_domain_mapping', NULL
FROM channel_country_domain_mapping GROUP BY channel_id, lower(country_code) HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'bad_seller_json', CAST(client_id AS VARCHAR), 'preferred_sellers', NULL
FROM preferred_sellers
WHERE coalesce(CASE WHEN json_valid(seller_details) THEN json_type(seller_details) END, '') <> 'OBJECT'
UNION ALL
SELECT 'clipped_prev', CAST(request_id AS VARCHAR), 'report_requests', request_id
FROM report_requests WHERE as_of - period_start > 21
"""

BRAND_SHARE_TREND_SQL = _query(
    """
    SELECT request_id, crawl_date, CAST(own_units AS BIGINT) AS day_upd, CAST(units AS BIGINT) AS total_units,
           """ + _pct("own_units", "units") + """ AS unit_share
    FROM (SELECT request_id, crawl_date, sum(unit_per_day) AS units,
                 coalesce(sum(unit_per_day) FILTER (WHERE own), 0) AS own_units
          FROM fp WHERE is_cur GROUP BY ALL)
    """
)

# Facts of all clients and days: every crawl row with every matching catalog and brand row.
_MARKET_FACTS = """
market_facts AS (
  SELECT s.client_id, s.channel_id, s.sku, s.crawl_date, lower(p.category) AS category, p.sub_category,
         trim(lower(m.brand)) AS brand, s.upd, s.revenue, s.organic_impressions, s.paid_impressions,
         s.overall_impressions
  FROM sku_analytics s
  JOIN pfm_vcm_master p
    ON p.client_id = s.client_id AND p.channel_id = s.channel_id AND p.channel_sku_id = s.sku
  JOIN client_level_brand_sku_mapping m
    ON m.client_id = s.client_id AND m.channel_id = s.channel_id AND m.channel_sku_id = s.sku
  WHERE EXISTS (SELECT 1 FROM client_master c WHERE c.id = s.client_id AND lower(c.country) = lower(p.country_code))
)
"""

MARKET_HISTORY_SQL = f"""
WITH {_MARKET_FACTS}
SELECT client_id, channel_id, crawl_date, category, sub_category, brand,
       CAST(coalesce(sum(upd), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(organic_impressions), 0) AS BIGINT) AS organic_impressions,
       CAST(coalesce(sum(paid_impressions), 0) AS BIGINT) AS paid_impressions,
       CAST(coalesce(sum(overall_impressions), 0) AS BIGINT) AS overall_impressions
FROM market_facts GROUP BY ALL
"""

WEEKLY_REPORT_REQUESTS_SQL = f"""
WITH {_MARKET_FACTS},
latest AS (SELECT client_id, channel_id, max(crawl_date) AS as_of FROM sku_analytics GROUP BY ALL)
SELECT row_number() OVER (ORDER BY client_id, channel_id, category, brand) AS request_id, *
FROM (
  SELECT DISTINCT f.client_id, l.as_of, CAST(l.as_of - 6 AS DATE) AS period_start, f.category, f.brand, f.channel_id
  FROM market_facts f JOIN latest l ON l.client_id = f.client_id AND l.channel_id = f.channel_id
  WHERE f.crawl_date BETWEEN l.as_of - 6 AND l.as_of AND f.brand IS NOT NULL AND f.category IS NOT NULL
    AND EXISTS (SELECT 1 FROM comp_sku_list_month_level t
                WHERE t.client_id = f.client_id AND t.channel_id = f.channel_id AND t.asin = f.sku))
"""

UNREPORTED_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT s.client_id, s.channel_id, s.sku,
         CASE WHEN NOT EXISTS (SELECT 1 FROM client_master c WHERE c.id = s.client_id) THEN 'unknown_client'
              WHEN NOT EXISTS (SELECT 1 FROM pfm_vcm_master p WHERE p.client_id = s.client_id
                AND p.channel_id = s.channel_id AND p.channel_sku_id = s.sku) THEN 'not_in_catalog'
              WHEN NOT EXISTS (SELECT 1 FROM pfm_vcm_master p JOIN client_master c
                ON c.id = p.client_id AND lower(c.country) = lower(p.country_code) WHERE p.client_id = s.client_id
                AND p.channel_id = s.channel_id AND p.channel_sku_id = s.sku) THEN 'other_country'
              WHEN NOT EXISTS (SELECT 1 FROM client_level_brand_sku_mapping m WHERE m.client_id = s.client_id
                AND m.channel_id = s.channel_id AND m.channel_sku_id = s.sku) THEN 'no_brand_row' END AS reason,
         s.first_day, s.last_day, s.units, s.revenue
  FROM (SELECT client_id, channel_id, sku, min(crawl_date) AS first_day, max(crawl_date) AS last_day,
               CAST(coalesce(sum(upd), 0) AS BIGINT) AS units,
               CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
        FROM sku_analytics GROUP BY ALL) s)
WHERE reason IS NOT NULL
"""

UNAUTHORISED_SELLERS_SQL = f"""
WITH authorised AS ({PREFERRED_SELLER_NAMES_SQL})
SELECT s.client_id, s.channel_id, trim(lower(s.buybox)) AS seller, count(DISTINCT s.sku) AS products,
       count(DISTINCT (s.sku, s.crawl_date)) AS product_days, min(s.crawl_date) AS first_day,
       max(s.crawl_date) AS last_day, CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM sku_analytics s
WHERE s.buybox IS NOT NULL
  AND EXISTS (SELECT 1 FROM comp_sku_list_month_level t
              WHERE t.client_id = s.client_id AND t.channel_id = s.channel_id AND t.asin = s.sku)
  AND NOT EXISTS (SELECT 1 FROM authorised a WHERE a.client_id = s.client_id AND a.seller = trim(lower(s.buybox)))
GROUP BY ALL
"""

COMPETITOR_PRICES_SQL = """
WITH prices AS (
  SELECT client_id, channel_id, sku, crawl_date, min(price) AS price
  FROM sku_analytics WHERE price > 0 GROUP BY ALL
)
SELECT o.client_id, o.channel_id, o.sku, o.crawl_date, o.price, min(r.price) AS lowest_rival_price,
       count(*) AS rivals, count(*) FILTER (WHERE r.price < o.price) AS cheaper_rivals
FROM prices o JOIN prices r
  ON r.client_id = o.client_id AND r.channel_id = o.channel_id AND r.crawl_date = o.crawl_date AND r.sku <> o.sku
WHERE EXISTS (
  SELECT 1 FROM comp_sku_list_month_level t JOIN client_master c
    ON c.id = t.client_id AND lower(c.country) = lower(t.country_code)
  WHERE t.client_id = o.client_id AND t.channel_id = o.channel_id AND t.asin = o.sku AND t.prod_target = r.sku
    AND t.type <> 'S' AND t.year = year(o.crawl_date) AND t.month = month(o.crawl_date))
GROUP BY ALL
"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "request_periods": REQUEST_PERIODS_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "category_catalog": CATEGORY_CATALOG_SQL,
    "brand_map": BRAND_MAP_SQL,
    "competitor_set": COMPETITOR_SET_SQL,
    "branded_catalog": BRANDED_CATALOG_SQL,
    "sku_day_facts": SKU_DAY_FACTS_SQL,
    "market_share": MARKET_SHARE_SQL,
    "share_of_voice": SHARE_OF_VOICE_SQL,
    "top_rivals_by_units": TOP_RIVALS_BY_UNITS_SQL,
    "top_rivals_by_impressions": TOP_RIVALS_BY_IMPRESSIONS_SQL,
    "category_daily_totals": CATEGORY_DAILY_TOTALS_SQL,
    "brand_daily_totals": BRAND_DAILY_TOTALS_SQL,
    "units_trend": UNITS_TREND_SQL,
    "impressions_trend": IMPRESSIONS_TREND_SQL,
    "brand_growth": BRAND_GROWTH_SQL,
    "growth_residual": GROWTH_RESIDUAL_SQL,
    "brand_waterfall": BRAND_WATERFALL_SQL,
    "sku_period_scores": SKU_PERIOD_SCORES_SQL,
    "brand_scorecard": BRAND_SCORECARD_SQL,
    "top_subcategories": TOP_SUBCATEGORIES_SQL,
    "subcategory_daily_units": SUBCATEGORY_DAILY_UNITS_SQL,
    "subcategory_volume": SUBCATEGORY_VOLUME_SQL,
    "subcategory_brand_volume": SUBCATEGORY_BRAND_VOLUME_SQL,
    "subcategory_brand_share": SUBCATEGORY_BRAND_SHARE_SQL,
    "subcategory_top_brands": SUBCATEGORY_TOP_BRANDS_SQL,
    "category_volume_share": CATEGORY_VOLUME_SHARE_SQL,
    "subcategory_share": SUBCATEGORY_SHARE_SQL,
    "subcategory_waterfall": SUBCATEGORY_WATERFALL_SQL,
    "subcategory_scorecard": SUBCATEGORY_SCORECARD_SQL,
    "sku_sales_rank": SKU_SALES_RANK_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "competitor_impressions": COMPETITOR_IMPRESSIONS_SQL,
    "relative_visibility": RELATIVE_VISIBILITY_SQL,
    "relative_visibility_paid_baseline": RELATIVE_VISIBILITY_PAID_BASELINE_SQL,
    "preferred_seller_names": PREFERRED_SELLER_NAMES_SQL,
    "buybox_seller_type": BUYBOX_SELLER_TYPE_SQL,
    "buybox_counts": BUYBOX_COUNTS_SQL,
    "price_and_rating": PRICE_AND_RATING_SQL,
    "out_of_stock_rate": OUT_OF_STOCK_RATE_SQL,
    "review_snapshot": REVIEW_SNAPSHOT_SQL,
    "product_scorecard": PRODUCT_SCORECARD_SQL,
    "channel_details": CHANNEL_DETAILS_SQL,
    "brand_share_trend": BRAND_SHARE_TREND_SQL,
    "market_history": MARKET_HISTORY_SQL,
    "weekly_report_requests": WEEKLY_REPORT_REQUESTS_SQL,
    "unreported_products": UNREPORTED_PRODUCTS_SQL,
    "unauthorised_sellers": UNAUTHORISED_SELLERS_SQL,
    "competitor_prices": COMPETITOR_PRICES_SQL,
}

PRODUCT_DAY_HISTORY_SQL = """
WITH held AS (
  SELECT client_id, channel_id, sku, crawl_date, trim(lower(buybox), ' ') AS seller, count(*) AS held
  FROM sku_analytics WHERE buybox IS NOT NULL GROUP BY ALL
), lists AS (
  SELECT client_id, channel_id, sku, crawl_date, string_agg(seller || '=' || held, ';' ORDER BY encode(seller)) AS sellers
  FROM held GROUP BY ALL
), days AS (
  SELECT client_id, channel_id, sku, crawl_date,
    count(*) AS crawl_rows,
    coalesce(sum(upd), 0)::BIGINT AS units,
    coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue,
    coalesce(sum(price), 0)::DECIMAL(28,2) AS price_total,
    coalesce(sum(organic_impressions), 0)::BIGINT AS organic_impressions,
    coalesce(sum(paid_impressions), 0)::BIGINT AS paid_impressions,
    coalesce(sum(overall_impressions), 0)::BIGINT AS overall_impressions,
    coalesce(sum(dq_score), 0)::DECIMAL(19,2) AS dq_score_total, count(dq_score) AS dq_score_rows,
    coalesce(sum(visibility_score), 0)::DECIMAL(19,2) AS visibility_score_total, count(visibility_score) AS visibility_score_rows,
    coalesce(sum(availability_score), 0)::DECIMAL(19,2) AS availability_score_total, count(availability_score) AS availability_score_rows,
    coalesce(sum(buyability_score), 0)::DECIMAL(19,2) AS buyability_score_total, count(buyability_score) AS buyability_score_rows,
    coalesce(sum(pricing_score), 0)::DECIMAL(19,2) AS pricing_score_total, count(pricing_score) AS pricing_score_rows,
    coalesce(sum(rating), 0)::DECIMAL(13,1) AS rating_total, count(rating) AS rating_rows,
    count(bsr_2) AS ranked_rows,
    coalesce(sum(upd) FILTER (bsr_2 IS NOT NULL), 0)::BIGINT AS ranked_units,
    coalesce(max(rating_count), 0) AS rating_count,
    count(availability) AS availability_rows,
    count(*) FILTER (availability = 'unavailable') AS unavailable_rows
  FROM sku_analytics GROUP BY ALL
)
SELECT days.*, coalesce(sellers, '') AS sellers
FROM days LEFT JOIN lists USING (client_id, channel_id, sku, crawl_date)
"""
