"""Validated loading of the report inputs.

Each table is read from ``<folder>/<name>.parquet`` (a file or a folder of
part files).  The stored column names and types are checked against the
declared schema before anything else runs, and the columns are then selected
in declared order, so a renamed or retyped column fails fast instead of
turning into NULLs deep inside a report.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` restricted to the declared columns, or raise SchemaMismatch."""
    declared = TABLE_SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one declared input table from ``folder`` and check its schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return check_schema(spark.read.parquet(path), name)


@dataclass
class ReportTables:
    """The nine report inputs as DataFrames.

    With ``product_days`` (a product history, see ``streaming.history``), the
    reports' sums are taken from it and not from ``sku_analytics``.
    """

    sku_analytics: DataFrame
    pfm_vcm_master: DataFrame
    client_level_brand_sku_mapping: DataFrame
    comp_sku_list_month_level: DataFrame
    client_master: DataFrame
    channel_master: DataFrame
    channel_country_domain_mapping: DataFrame
    preferred_sellers: DataFrame
    report_requests: DataFrame | None = None
    product_days: DataFrame | None = None

    def with_requests(self, requests: DataFrame) -> ReportTables:
        return replace(self, report_requests=requests)


def load_report_tables(spark: SparkSession, folder: str, with_requests: bool = True) -> ReportTables:
    """Load and schema-check the report inputs stored under ``folder``."""
    names = [n for n in TABLE_SCHEMAS if n != "report_requests"]
    frames = {n: read_table(spark, folder, n) for n in names}
    requests = read_table(spark, folder, "report_requests") if with_requests else None
    return ReportTables(report_requests=requests, **frames)


__all__ = [
    "ReportTables",
    "SchemaMismatch",
    "check_schema",
    "load_report_tables",
    "read_table",
]
