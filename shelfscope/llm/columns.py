"""Reading id and text columns inside Arrow-batched tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents handled at a time inside a task; bounds the Python objects alive at once.
SLICE_ROWS = 256


def text_bytes(text: Column) -> Column:
    """A text column as UTF-8 bytes; a null text is empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def id_and_bytes(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and the text as UTF-8 bytes (a null text is empty); other columns are left out."""
    return df.select(df[id_col].cast("long").alias("id"), text_bytes(df[text_col]).alias("data"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[tuple[list, list[bytes]]]:
    """The ids and texts of an ``id_and_bytes`` frame, ``rows`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()
