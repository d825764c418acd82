"""Quality scores by voting among the nearest labelled documents.

A document becomes a bag of terms: its words, their shapes (letter case,
digits, attached symbols), adjoining shapes, and a few facts about the whole
text (length, share of repeated words and lines, words said again at once).
Terms are hashed into a fixed number of dimensions, weighted by rarity and reduced to a few dozen latent dimensions
by a truncated singular value decomposition of the labelled sample.  The
labelled vectors are broadcast - their number is bounded by ``sample_rows``,
and so is the size of the whole model - and every document is compared with
all of them, in blocks, by cosine.  Its nearest neighbours vote with their
similarity as weight.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.columns import SLICE_ROWS, id_and_bytes, slices, text_bytes

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 4000
DIMENSIONS = 4096
LATENT = 64
NEIGHBOURS = 25
_WORD_BUCKETS = 2048
_SHAPE_BUCKETS = 1024
_KNOWN_WORDS = 500_000  # words whose buckets a task remembers
_SHAPE = bytes(
    97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256)
)
_RUN = re.compile(rb"(.)\1+", re.S)


class _Buckets(dict):
    """Word -> its hashed dimension and that of its shape, packed in one integer."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        shape = _RUN.sub(rb"\1", word.translate(_SHAPE))
        found = self[word] = (zlib.crc32(word.lower()) % _WORD_BUCKETS) * _SHAPE_BUCKETS + zlib.crc32(shape) % _SHAPE_BUCKETS
        return found


_buckets = _Buckets()


def _share(total: int, distinct: int) -> int:
    """Tenths of repeated items, 0 to 9."""
    return 9 - int(9 * distinct / total) if total else 0


def terms(data: bytes) -> np.ndarray:
    """Term counts of a text, dampened: one number per hashed dimension."""
    words = data.split()
    packed = np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))
    shapes = packed % _SHAPE_BUCKETS
    pairs = (shapes[:-1] * 31 + shapes[1:]) % (_SHAPE_BUCKETS - 64)
    lines = data.split(b"\n")
    stuck = int(9 * np.mean(packed[1:] == packed[:-1])) if len(words) > 1 else 0
    facts = [
        min(len(data).bit_length(), 31),
        32 + _share(len(words), len(set(words))),
        42 + _share(len(lines), len(set(lines))),
        52 + stuck,
    ]
    counts = np.zeros(DIMENSIONS, np.float32)
    counts[:_WORD_BUCKETS] = np.bincount(packed // _SHAPE_BUCKETS, minlength=_WORD_BUCKETS)
    counts[_WORD_BUCKETS : _WORD_BUCKETS + _SHAPE_BUCKETS] = np.bincount(shapes, minlength=_SHAPE_BUCKETS)
    counts[_WORD_BUCKETS + _SHAPE_BUCKETS : -64] = np.bincount(pairs, minlength=_SHAPE_BUCKETS - 64)
    counts = np.log1p(counts)
    counts[-64:][facts] = 3
    return counts


@dataclass
class NeighbourModel:
    """Labelled vectors in the latent space, and how to bring a document there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, counts: np.ndarray, labels: list[int], latent: int = LATENT, neighbours: int = NEIGHBOURS):
        """Fit on the term counts of labelled documents, one row each."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        rows = _unit(counts * weights)
        # Truncated decomposition by power iteration from a fixed start.
        start = np.random.default_rng(0).standard_normal((DIMENSIONS, min(latent, max(1, len(counts)))), np.float32)
        axes = np.linalg.qr(start)[0]
        for _ in range(6):
            axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
        return cls(weights, axes, _unit(rows @ axes), np.array(labels, np.float32), neighbours)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        rows = _unit(np.array([terms(t) for t in texts], np.float32) * self.weights)
        near = _unit(rows @ self.axes) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, at, axis=1), 1e-6).astype(np.float64) ** 4
        return (weight * self.labels[at]).sum(axis=1) / weight.sum(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def held_out(doc_id) -> F.Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> NeighbourModel:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out fifth, chosen by a hash of their ids.

    Only their term counts, of a fixed size each, reach the driver.
    """
    usable = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    texts = id_and_bytes(docs, "doc_id", "text")


    @F.arrow_udf("binary")
    def counted(data: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(terms(t.as_py()).tobytes()) for t in data], pa.binary())

    found = texts.join(F.broadcast(chosen), texts["id"] == chosen["doc_id"])
    # Repeated rows of an id count once, so that the sample stays within its bound.
    rows = found.select("id", "quality", counted("data").alias("counts")).groupBy("id").agg(F.min(F.struct("quality", "counts")).alias("row"))
    rows = sorted(rows.collect(), key=lambda r: r.id)
    counts = np.frombuffer(b"".join(zlib.decompress(r.row.counts) for r in rows), np.float32).reshape(-1, DIMENSIONS)
    return NeighbourModel.fit(counts, [int(r.row.quality) for r in rows])


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Per document: doc_id and score from 0 to 1.  Null and empty texts are scored like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            found = pa.array(shared.value.scores(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), found], ["doc_id", "score"])

    return id_and_bytes(docs, "doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows that score ``least`` or more, all columns kept.

    Every row is judged by its own text, so repeated and missing ids change
    nothing, and the texts are not shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, labels))

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(at, SLICE_ROWS).to_pylist() for at in range(0, len(texts), SLICE_ROWS))
        return pa.array([bool(s >= least) for part in parts for s in shared.value.scores(part)], pa.bool_())

    return docs.where(good(text_bytes(docs["text"])))
