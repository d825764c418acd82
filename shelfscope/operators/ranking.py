"""Row numbers within groups without gathering a group into one task.

``Window.partitionBy(g).orderBy(...)`` sorts every group inside a single
task, so one busy request (a third of all products) would sit on one core.
``distributed_row_number`` instead range-partitions the rows on the group
and sort keys across all tasks, numbers rows locally, and adds each task's
offset: the number of rows of the same group in earlier tasks.  The offsets
come from a small table of (group, task) counts, so no task ever holds more
than its range slice.

The sort keys must identify a row within its group (a total order), which
makes the local order deterministic.  The partitioned rows are stored once
(``storage.materialize``) before the offsets are counted, so the counts and
the numbered rows come from one partitioning: two separate range shuffles
could sample different boundaries.  A lost stored block is rebuilt through
the same fixed partitioner, so retries give the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.storage import materialize

# Local positions produced by monotonically_increasing_id: task index in the
# upper 31 bits, position within the task in the lower 33 bits.
_POSITION_BITS = 33


def range_placed(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows range-partitioned and sorted on (group, order), with their task and position.

    ``_rn_id`` is the row's position id (task index and position in task),
    ``_rn_task`` the task index.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return ordered.withColumn("_rn_id", F.monotonically_increasing_id()).withColumn(
        "_rn_task", F.shiftright("_rn_id", _POSITION_BITS)
    )


def distributed_row_number(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, 3 ... within each group, following ``order``."""
    placed = materialize(range_placed(df, group_cols, order, num_partitions))
    counts = placed.groupBy(*group_cols, "_rn_task").agg(
        F.count(F.lit(1)).alias("_rn_count"), F.min("_rn_id").alias("_rn_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_rn_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_rn_offset", F.coalesce(F.sum("_rn_count").over(earlier), F.lit(0))
    ).drop("_rn_count")
    cond = [placed[g].eqNullSafe(offsets[g]) for g in group_cols] + [
        placed["_rn_task"] == offsets["_rn_task"]
    ]
    joined = placed.join(offsets, cond).select(
        placed["*"], offsets["_rn_offset"], offsets["_rn_first"]
    )
    number = (F.col("_rn_offset") + F.col("_rn_id") - F.col("_rn_first") + 1).cast("bigint")
    return joined.withColumn(out, number).drop("_rn_id", "_rn_task", "_rn_offset", "_rn_first")
