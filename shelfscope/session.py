"""A Spark session configured for report jobs.

The settings matter at scale, not on a laptop:

* Adaptive query execution re-plans at every shuffle with real sizes: it
  turns joins with a small side into broadcast joins, coalesces small
  shuffle partitions and splits skewed ones (one client can hold a large
  share of all crawl rows).
* ``spark.sql.shuffle.partitions`` is the initial shuffle width; set it to
  about the shuffled bytes of the largest stage divided by the advisory
  partition size (for example 4000 for ~500 GB), and let AQE coalesce down.
* ``spark.sql.files.maxPartitionBytes`` sizes scan tasks; 128 MB keeps the
  wide crawl rows of one task well inside executor memory.
* Checkpoints of shared frames are deleted once nothing refers to them.
* Timestamps are handled in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

REPORT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def report_session(
    app_name: str = "shelfscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the report settings (``extra`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(REPORT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
