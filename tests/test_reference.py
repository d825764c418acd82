"""Every report query agrees with its reference SQL run in DuckDB.

The Spark plans pre-aggregate per catalog slice and fan results out to
requests; the reference SQL computes each request's facts row by row.  Both
run over the real test tables and over the odd copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfscope.operators.reference_sql import REFERENCE_SQL
from shelfscope.plans.pipeline import ReportPipeline
from shelfscope.plans import queries
from shelfscope.sources import load_report_tables
from tests.compare import close_decimals, diff, duck_bag, duckdb_over, spark_bag

# Weighted means average quotients; the reference computes them in doubles.
APPROXIMATE = {"brand_scorecard", "subcategory_scorecard"}
FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def world(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, ReportPipeline(load_report_tables(spark, folder)), duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(world, spark, name):
    folder, pipeline, con = world
    if hasattr(pipeline, name):
        df = getattr(pipeline, name)()
    else:
        df = getattr(queries, name)(spark, folder)
    s_cols, s_rows = spark_bag(df)
    d_cols, d_rows = duck_bag(con, REFERENCE_SQL[name])
    assert s_cols == d_cols
    if name in APPROXIMATE:
        assert close_decimals(s_rows, d_rows, Decimal("0.01")), diff(s_rows, d_rows)
    else:
        assert s_rows == d_rows, diff(s_rows, d_rows)
