"""Packing token sequences with little padding, as a cutting-stock problem.

Documents become token ids and are cut into pieces of the sequence length
and a rest.  The rests must share sequences.  Their lengths are counted in a
histogram of fixed size, and a linear program chooses how often each pattern
of lengths is used: patterns are generated one at a time by a knapsack over
the program's prices until none helps.  The solution is rounded down, what
is left over is packed greedily, and documents, ranked within their length
class, take the places of the patterns in turn.

Only the histogram and the patterns, whose sizes don't depend on the number
of documents, are on the driver; ranking and placing are Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.columns import id_and_bytes, slices
from shelfscope.llm.tokens import TextEncoder
from shelfscope.operators.ranking import distributed_row_number
from shelfscope.storage import materialize

#: Length classes in the linear program, at most.
CLASSES = 128
#: The program stops when no pattern can improve it by more than this share.
TOLERANCE = 0.003


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``length`` ids: doc_id, start, length, doc_tokens and ids (packed 32-bit integers).

    Every document ends with ``end_id``; a null or empty text is that id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for ids, texts in slices(batches):
            rows = [
                (doc, start // 4, len(piece) // 4, len(data) // 4, piece)
                for doc, data in zip(ids, (found + end for found in encoder.encode(texts)))
                for start in range(0, len(data), 4 * length)
                for piece in (data[start : start + 4 * length],)
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.binary()])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return id_and_bytes(docs, "doc_id", "text").mapInArrow(cut, schema)


_encoders: dict[int, TextEncoder] = {}


def _encoder(shared) -> TextEncoder:
    """The process's encoder for a broadcast definition, kept with its known words between tasks."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(shared.value)
    return _encoders[key]


def length_classes(histogram: np.ndarray, most: int = CLASSES) -> np.ndarray:
    """Upper ends of at most ``most`` length classes, closer together where lengths are frequent."""
    weight = np.cumsum(np.sqrt(histogram))
    used = np.flatnonzero(histogram)
    if len(used) <= most:
        return used
    ends = np.searchsorted(weight, np.linspace(0, weight[-1], most + 1)[1:] - 1e-9)
    return np.unique(np.append(np.minimum(ends, used[-1]), used[-1]))


def _knapsack(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits in ``room``; every size may be used repeatedly."""
    worth = np.flatnonzero(prices > 1e-12)
    best = np.zeros((len(worth) + 1, room + 1))  # by the number of sizes considered, and the room
    for i, k in enumerate(worth):
        row = best[i + 1]
        row[:] = best[i]
        copies = 1
        while copies * sizes[k] <= room:  # 1, 2, 4 ... more copies: every number is reached
            shift = copies * sizes[k]
            np.maximum(row[shift:], row[:-shift] + copies * prices[k], out=row[shift:])
            copies *= 2
    pattern, r = np.zeros(len(sizes), int), room
    for i in range(len(worth), 0, -1):
        while r >= sizes[worth[i - 1]] and best[i, r] > best[i - 1, r] + 1e-12:
            pattern[worth[i - 1]] += 1
            r -= sizes[worth[i - 1]]
    return best[-1, room], pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size) and how often to use each, which together cover the demand exactly."""
    m = len(sizes)
    basis = np.diag(room // sizes).astype(float)  # a column for each pattern in use
    inverse = np.linalg.inv(basis)
    uses = inverse @ demand
    for step in range(40 * m):
        value, pattern = _knapsack(sizes, inverse.sum(axis=0), room)
        if value <= 1 + TOLERANCE:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = ratio.argmin()
        uses = uses - ratio[out] * change
        uses[out] = ratio[out]
        basis[:, out] = pattern
        if step % 100 == 99:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
    found, left = [], demand.astype(int).copy()
    for pattern, n in sorted(zip(basis.T.astype(int), uses), key=lambda x: -x[1]):
        n = min(int(n + 1e-6), *(left[pattern > 0] // pattern[pattern > 0]))
        if n > 0:
            found.append((pattern, n))
            left -= n * pattern
    while left.any():  # what rounding left over: the largest that fit, as often as the rest allows
        pattern, space = np.zeros(m, int), room
        for k in range(m - 1, -1, -1):
            pattern[k] = min(left[k], space // sizes[k])
            space -= pattern[k] * sizes[k]
        n = (left[pattern > 0] // pattern[pattern > 0]).min()
        found.append((pattern, n))
        left -= n * pattern
    return found


def _places(patterns: list[tuple[np.ndarray, int]], m: int) -> list[tuple[np.ndarray, ...]]:
    """For each class: where a run of ranks starts, its first sequence and its pieces per sequence."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(m)]
    taken, sequence = np.zeros(m, np.int64), 0
    for pattern, n in patterns:
        for k in np.flatnonzero(pattern):
            runs[k].append((taken[k], sequence, pattern[k]))
            taken[k] += n * pattern[k]
        sequence += n
    return [tuple(np.array(r, np.int64).reshape(-1, 3).T) for r in runs]


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces, so that sequences hold at most ``length`` ids.

    ``pieces`` needs doc_id, start and length (1 to ``length``); other
    columns pass through.  Offsets are gapless from 0 in each sequence.
    """
    pieces = materialize(pieces)
    histogram = np.zeros(length + 1)
    for r in pieces.groupBy("length").count().collect():
        histogram[r["length"]] = r["count"]
    sizes = length_classes(histogram)
    demand = np.diff(np.concatenate(([0], np.cumsum(histogram)[sizes])))
    sizes, demand = sizes[demand > 0], demand[demand > 0]
    patterns = cutting_patterns(sizes, demand, length) if len(sizes) else []
    shared = pieces.sparkSession.sparkContext.broadcast((sizes, _places(patterns, len(sizes))))

    classed = pieces.withColumn(
        "size_class", F.lit(0) if not len(sizes) else F.size(F.filter(F.array(*(F.lit(int(s)) for s in sizes)), lambda s: s < F.col("length")))
    )
    ranked = distributed_row_number(classed, ["size_class"], [F.desc("length"), F.asc("doc_id"), F.asc("start")], "rank")

    @F.pandas_udf("long")
    def sequence(size_class: pd.Series, rank: pd.Series) -> pd.Series:
        found = np.zeros(len(rank), np.int64)
        for k in size_class.unique():
            mine = (size_class == k).to_numpy()
            first_rank, first_sequence, each = shared.value[1][k]
            r = rank.to_numpy()[mine] - 1
            run = np.searchsorted(first_rank, r, "right") - 1
            found[mine] = first_sequence[run] + (r - first_rank[run]) // each[run]
        return pd.Series(found)

    # A sequence has at most ``length`` pieces, so no window grows with the input.
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.withColumn("sequence_id", sequence("size_class", "rank")).drop("size_class", "rank")
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Where each piece of each document goes: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    The ids themselves are not moved about: a loader encodes a document and
    copies the piece to its offset, and the checksum tells that it has the
    right ids.  ``packed_sequences`` does this for a whole table.
    """
    pieces = token_pieces(docs, tokenizer_file, length, end_id)
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), length)


def packed_sequences(docs: DataFrame, placed: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The sequences that ``pack_documents`` planned: sequence_id and ids, packed 32-bit integers without padding."""
    pieces = token_pieces(docs, tokenizer_file, length, end_id).select("doc_id", "start", F.hex("ids").alias("ids"))
    joined = pieces.join(placed.select("doc_id", "start", "sequence_id", "offset"), ["doc_id", "start"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return joined.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))
