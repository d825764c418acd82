"""Answer report requests that arrive as Parquet files in a folder.

A Structured Streaming file source reads new request files; each
micro-batch is handed to the batch writer (``plans.batch``), which builds
the documents of its requests in one job and commits them.  The stream's
checkpoint records which files were consumed, and the writer skips requests
that already have a committed document, so a micro-batch replayed after a
stop neither loses nor duplicates a document.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfscope.plans.batch import write_report_batch
from shelfscope.sources.schemas import REPORT_REQUESTS
from shelfscope.sources.tables import ReportTables


def start_report_stream(
    tables: ReportTables,
    requests_dir: str,
    out_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that writes the report of every request file put in ``requests_dir``.

    ``available_now`` processes the files present and stops; otherwise the
    stream keeps running with ``processing_time`` (for example
    ``"1 minute"``) between micro-batches.
    """
    spark = tables.sku_analytics.sparkSession
    reader = spark.readStream.schema(REPORT_REQUESTS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(requests_dir)

    def answer(batch: DataFrame, batch_id: int) -> None:
        stored = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if stored.limit(1).count() == 0:
                return
            run = f"stream-{batch_id}-{uuid.uuid4().hex[:8]}"
            when = dt.datetime.now(dt.timezone.utc)
            write_report_batch(tables.with_requests(stored), out_dir, when, run)
        finally:
            stored.unpersist()

    writer = requests.writeStream.foreachBatch(answer).option(
        "checkpointLocation", checkpoint_location
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
