"""Cutting lineage of shared intermediate results.

A frame that many outputs read (the top products, the SKU summary) is
stored once.  With a checkpoint folder configured on the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``, which on a
cluster must be a shared folder), the frame is written there with a reliable
``checkpoint``: later stages read it back even if the executors that
computed it are gone.  Without one, it is persisted in memory and on disk,
and a lost block is recomputed from its lineage.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if one is configured."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder that all executors share, in the checkpoint folder."""
    place = checkpoint_dir(spark)
    if place is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{place}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a frame that reads the stored result."""
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return stored
