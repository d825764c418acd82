"""Input validation rules and schema checks on load, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfscope.sources import SchemaMismatch, read_table
from shelfscope.sources.tables import check_schema


def test_loading_rejects_a_retyped_or_missing_column(spark, data_dir, scratch):
    good = read_table(spark, f"{data_dir}/sf0.001", "channel_master")
    assert good.columns == ["id", "name"]
    retyped = good.withColumn("id", F.col("id").cast("bigint"))
    with pytest.raises(SchemaMismatch, match="id is bigint"):
        check_schema(retyped, "channel_master")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        check_schema(good.drop("name"), "channel_master")
