"""A stored table of sums that micro-batches add to and that stays cheap to read.

Layout of the output folder::

    <out>/rows/run=<run id>/crawl_date=<day>/   the rows of a micro-batch, or of several merged ones
    <out>/manifests/batch=<batch id>/           the runs that count once that micro-batch is in

A micro-batch is written to a run of its own.  Runs of the same level are
merged into one of the next level as soon as there are ``merge_runs`` of them,
so their number grows with the logarithm of the number of micro-batches.  The
manifest comes last and is one file: until it is there, readers see the table
as it was before, whatever else was written.  A micro-batch that is replayed
after a stop is skipped if its manifest is there, and written anew if not.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MERGE_RUNS = 8
MANIFEST = "run string, level int"


def by_day(rows: DataFrame) -> DataFrame:
    """Rows dealt to tasks by day and channel.

    Sums by these and further keys are then made without another shuffle, and
    written as a few files per day.
    """
    return rows.repartition("crawl_date", "channel_id")


class SummedHistory:
    """The table in ``out_dir``.  ``merge`` adds up rows with equal keys; ``crawl_date`` and ``channel_id`` are two of them."""

    def __init__(self, spark: SparkSession, out_dir: str, schema: str, merge: Callable[[DataFrame], DataFrame], merge_runs: int = MERGE_RUNS) -> None:
        self.spark, self.out_dir, self.schema, self.merge, self.merge_runs = spark, out_dir, schema, merge, merge_runs

    def runs(self) -> tuple[int, list[tuple[str, int]]]:
        """The last micro-batch that counts (-1: none) and the runs (id, level) that hold the table."""
        try:
            files = self.spark.read.schema(MANIFEST).parquet(f"{self.out_dir}/manifests").inputFiles()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            files = []
        last = max((int(re.search(r"/batch=(\d+)/", f)[1]) for f in files), default=-1)
        if last < 0:
            return last, []
        manifest = self.spark.read.schema(MANIFEST).parquet(f"{self.out_dir}/manifests/batch={last}")
        return last, sorted((r.run, r.level) for r in manifest.collect())

    def _stored(self, runs: list[tuple[str, int]]) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        if not runs:
            return empty
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.out_dir}/rows")
        return reader.parquet(*(f"{self.out_dir}/rows/run={run}" for run, _ in runs)).select(*empty.columns)

    def _write(self, rows: DataFrame) -> str:
        run = uuid.uuid4().hex
        # Files by day and ordered by client, so that reports skip what they don't need.
        ordered = rows.sortWithinPartitions("crawl_date", "client_id")
        ordered.write.partitionBy("crawl_date").parquet(f"{self.out_dir}/rows/run={run}")
        return run

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch, one per key and best placed ``by_day``, unless it counts already."""
        last, runs = self.runs()
        if batch_id <= last:
            return
        runs.append((self._write(rows), 0))
        while full := [level for level, n in Counter(level for _, level in runs).items() if n >= self.merge_runs]:
            old = [run for run in runs if run[1] == full[0]]
            merged = self._write(self.merge(by_day(self._stored(old))))
            runs = [run for run in runs if run not in old] + [(merged, full[0] + 1)]
        self.spark.createDataFrame(runs, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.out_dir}/manifests/batch={batch_id}")

    def read(self) -> DataFrame:
        """The table, one row per key.  A filter on ``crawl_date`` reads the files of those days only."""
        runs = self.runs()[1]
        stored = self._stored(runs)
        return self.merge(stored) if len(runs) > 1 else stored  # a single run has one row per key already
