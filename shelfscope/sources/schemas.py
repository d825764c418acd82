"""Declared schemas of the nine report inputs.

Every column is nullable in storage; which ones the reports rely on being
filled is checked by the input validation, not by the schema.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCORE = DecimalType(9, 2)
MONEY = DecimalType(18, 2)

SKU_ANALYTICS = _schema(
    ("client_id", IntegerType()),
    ("channel_id", IntegerType()),
    ("sku", StringType()),
    ("crawl_date", DateType()),
    ("dq_score", SCORE),
    ("visibility_score", SCORE),
    ("availability_score", SCORE),
    ("buyability_score", SCORE),
    ("pricing_score", SCORE),
    ("organic_impressions", LongType()),
    ("paid_impressions", LongType()),
    ("overall_impressions", LongType()),
    ("upd", LongType()),
    ("price", MONEY),
    ("revenue", MONEY),
    ("bsr_2", IntegerType()),
    ("availability", StringType()),
    ("rating", DecimalType(3, 1)),
    ("rating_count", LongType()),
    ("buybox", StringType()),
    ("review", StringType()),
)

PFM_VCM_MASTER = _schema(
    ("client_id", IntegerType()),
    ("channel_id", IntegerType()),
    ("country_code", StringType()),
    ("channel_sku_id", StringType()),
    ("sku_title", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
)

CLIENT_LEVEL_BRAND_SKU_MAPPING = _schema(
    ("client_id", IntegerType()),
    ("channel_id", IntegerType()),
    ("channel_sku_id", StringType()),
    ("brand", StringType()),
)

COMP_SKU_LIST_MONTH_LEVEL = _schema(
    ("client_id", IntegerType()),
    ("channel_id", IntegerType()),
    ("country_code", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("asin", StringType()),
    ("prod_target", StringType()),
    ("type", StringType()),
)

CLIENT_MASTER = _schema(("id", IntegerType()), ("country", StringType()))

CHANNEL_MASTER = _schema(("id", IntegerType()), ("name", StringType()))

CHANNEL_COUNTRY_DOMAIN_MAPPING = _schema(
    ("channel_id", IntegerType()),
    ("country_code", StringType()),
    ("url_format", StringType()),
)

PREFERRED_SELLERS = _schema(("client_id", IntegerType()), ("seller_details", StringType()))

REPORT_REQUESTS = _schema(
    ("request_id", LongType()),
    ("client_id", IntegerType()),
    ("as_of", DateType()),
    ("period_start", DateType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("channel_id", IntegerType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "sku_analytics": SKU_ANALYTICS,
    "pfm_vcm_master": PFM_VCM_MASTER,
    "client_level_brand_sku_mapping": CLIENT_LEVEL_BRAND_SKU_MAPPING,
    "comp_sku_list_month_level": COMP_SKU_LIST_MONTH_LEVEL,
    "client_master": CLIENT_MASTER,
    "channel_master": CHANNEL_MASTER,
    "channel_country_domain_mapping": CHANNEL_COUNTRY_DOMAIN_MAPPING,
    "preferred_sellers": PREFERRED_SELLERS,
    "report_requests": REPORT_REQUESTS,
}
