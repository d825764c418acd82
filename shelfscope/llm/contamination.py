"""Benchmark decontamination: find benchmark passages inside training documents.

Words are runs of letters, digits and non-ASCII characters, compared without
regard to the case of A-Z.  Every run of ``window`` consecutive words of a
benchmark item is a window; an item with fewer words is one window of all of
them.  The windows, hashed, are broadcast; each document is scanned once, a
hash hit is verified word by word, and every document word inside an
occurrence is hit.

A benchmark is small next to a corpus, but nothing guarantees it: its size
is summed first.  Beyond ``broadcast_bytes`` no task gets all of it.  Then
documents and windows are joined on 64-bit keys of word runs, and each
document is scanned with the few windows that share a key with it.  As every
hit is verified by its words, both ways return the same rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.columns import SLICE_ROWS, id_and_bytes, slices, text_bytes
from shelfscope.storage import materialize

#: Largest benchmark, in bytes of text, whose windows are broadcast; they need about 80 times as much memory.
BROADCAST_BYTES = 4 << 20
_FACTOR = 0x9E3779B97F4A7C15
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
#: Lower-cases A-Z and turns every byte that is not part of a word into a blank.
_TO_WORDS = bytes(b if b in _WORD_BYTES else ord(chr(b).lower()) if 65 <= b <= 90 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(data: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return data.translate(_TO_WORDS).split()


class WindowSet:
    """The distinct word windows of benchmark items, by length, with the items that hold them."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            n = min(window, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                owners[n][tuple(ids[i : i + n])].add(item)
        self.by_length = {n: self._table(n, found) for n, found in owners.items()}

    @staticmethod
    def _table(n: int, found: dict[tuple[int, ...], set[str]]):
        windows, items = np.array(list(found), np.uint64), list(found.values())
        factor = _FACTOR
        while True:  # another factor in the unlikely case that two windows share a hash
            powers = np.array([pow(factor, k + 1, 1 << 64) for k in range(n)], np.uint64)
            hashes = (windows * powers).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            if len(np.unique(hashes)) == len(hashes):
                return powers, hashes[order], windows[order], [items[i] for i in order]
            factor += 2

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Positions of the words inside any occurring window, and the items concerned."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        hit, items = np.zeros(len(words), bool), set()
        for n, (powers, hashes, windows, owners) in self.by_length.items():
            at = np.flatnonzero(unknown[n:] == unknown[:-n])
            if not len(at):
                continue
            found = np.zeros(len(at), np.uint64)
            for k in range(n):
                found += ids[at + k] * powers[k]
            place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            same = hashes[place] == found
            at, place = at[same], place[same]
            for k in range(n):
                same = ids[at + k] == windows[place, k]
                at, place = at[same], place[same]
            for k in range(n):
                hit[at + k] = True
            for j in np.unique(place):
                items |= owners[j]
        return np.flatnonzero(hit), items


def _items(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    return benchmark.select(benchmark[item_col].cast("string").alias("item"), text_bytes(benchmark[text_col]).alias("data"))


def _broadcast_windows(items: DataFrame, window: int, limit: int) -> Broadcast | None:
    """The windows of all items as one broadcast set, or None if their texts exceed ``limit`` bytes."""
    if (items.agg(F.sum(F.octet_length("data"))).first()[0] or 0) > limit:
        return None
    return items.sparkSession.sparkContext.broadcast(WindowSet(((r.item, bytes(r.data)) for r in items.collect()), window))


def _run_keys(words: list[bytes], lengths: Iterable[int]) -> list[np.ndarray]:
    """For each length, a 64-bit key of every run of so many consecutive words."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = []
    for n in lengths:
        keys = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            keys += hashes[k : k + len(keys)] * np.uint64(pow(_FACTOR, k + 1, 1 << 64))
        found.append(keys.view(np.int64))
    return found


def _keyed_windows(items: DataFrame, window: int) -> DataFrame:
    """The distinct windows of all items: key, n (words), item, words (joined by spaces)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, texts in slices(batches):
            for item, words in zip(names, map(words_of, texts)):
                if n := min(window, len(words)):
                    (keys,) = _run_keys(words, [n])
                    runs = [b" ".join(words[i : i + n]) for i in range(len(keys))]
                    columns = [pa.array(keys), pa.array([n] * len(keys), pa.int32()), pa.array([item] * len(keys), pa.string()), pa.array(runs, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "n", "item", "words"])

    return items.mapInArrow(cut, "key long, n int, item string, words binary").distinct()


def _with_windows(docs: DataFrame, data: Column, items: DataFrame, window: int) -> DataFrame:
    """``docs`` with ``_windows``: the benchmark windows (item, words) that share a key with the text ``data``.

    Texts are told apart by a 64-bit hash.  Texts or windows that share one by
    chance only add windows, which the scan then does not find.
    """
    windows = materialize(_keyed_windows(items, window))
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # at most ``window`` numbers

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, texts in slices(batches):
            for text_hash, text in zip(hashes, texts):
                found = np.unique(np.concatenate([np.empty(0, np.int64), *_run_keys(words_of(text), lengths)]))
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), text_hash)), pa.array(found)], ["_text_hash", "key"])

    shared = (
        docs.select(F.xxhash64(data).alias("hash"), data.alias("data"))
        .mapInArrow(keys, "_text_hash long, key long")
        .join(windows.select("key").distinct(), "key", "left_semi")
        .distinct()
    )
    near = shared.join(windows, "key").groupBy("_text_hash").agg(F.collect_set(F.struct("item", "words")).alias("_windows"))
    return docs.withColumn("_text_hash", F.xxhash64(data)).join(near, "_text_hash", "left").drop("_text_hash")


def _own_set(windows: list[dict] | None, window: int) -> WindowSet:
    return WindowSet(((w["item"], w["words"]) for w in windows or ()), window)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Per document: doc_id, n_words, hit_words (positions from 0) and items (distinct, sorted ids as text).

    A null or empty text has no words and no hits.  Items repeated in the
    benchmark count once; items without an id mark words but are not listed.
    Every row is judged by its own text and returned, whatever its id.
    """
    texts, items = id_and_bytes(docs, id_col, text_col), _items(benchmark, item_col, text_col)
    shared = _broadcast_windows(items, window, broadcast_bytes)
    if shared is None:
        texts = _with_windows(texts, F.col("data"), items, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, SLICE_ROWS) for start in range(0, batch.num_rows, SLICE_ROWS)):
                ids, texts, *near = (c.to_pylist() for c in part.columns)
                words = [words_of(t) for t in texts]
                sets = (_own_set(w, window) for w in near[0]) if near else repeat(shared.value)
                hits = [s.hits(w) for s, w in zip(sets, words)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array([len(w) for w in words], pa.int64()),
                        pa.array([at for at, _ in hits], pa.list_(pa.int32())),
                        pa.array([sorted(i for i in found if i is not None) for _, found in hits], pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "hit_words", "items"],
                )

    return texts.mapInArrow(scan, "doc_id long, n_words long, hit_words array<int>, items array<string>")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The rows without any benchmark window, all columns kept.

    Every row is judged by its own text, so repeated and missing ids change
    nothing.  Texts are shuffled only for a benchmark too large to broadcast.
    """
    items, data = _items(benchmark), text_bytes(docs["text"])
    shared = _broadcast_windows(items, window, broadcast_bytes)
    if shared is None:

        @F.arrow_udf("boolean")
        def apart(texts: pa.Array, near: pa.Array) -> pa.Array:
            return pa.array([not len(_own_set(w.as_py(), window).hits(words_of(t.as_py()))[0]) for t, w in zip(texts, near)], pa.bool_())

        marked = _with_windows(docs, data, items, window)
        return marked.where(F.col("_windows").isNull() | apart(text_bytes(F.col("text")), F.col("_windows"))).select(*docs.columns)

    @F.arrow_udf("boolean")
    def free(texts: pa.Array) -> pa.Array:
        return pa.array([not len(shared.value.hits(words_of(t.as_py()))[0]) for t in texts], pa.bool_())

    return docs.where(free(data))


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """All documents (doc_id, text), with the hit words cut out of their texts."""

    @F.pandas_udf("string")
    def cut(texts, hits):
        def one(text, at):
            spans = [m.span() for m in _WORD.finditer(text)]
            edges = [0, *(x for i in at for x in spans[i]), len(text)]
            return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

        return texts.combine(hits, one)

    hits = find_contamination(docs, benchmark, window).where(F.size("hit_words") > 0)
    joined = docs.select("doc_id", "text").join(hits.select("doc_id", "hit_words"), "doc_id", "left")
    clean = joined.where("hit_words is null").select("doc_id", "text")
    return clean.unionByName(joined.where("hit_words is not null").select("doc_id", cut("text", "hit_words").alias("text")))
