"""Removing passages that an earlier document already has.

A byte is removed if some string of ``length`` bytes over it also starts in
a document with a smaller id.  Such strings can start anywhere, and there
are as many as bytes, so they are not listed one by one.  Instead:

1. The start positions of a document are grouped into runs whose strings
   share the same smallest hash of a short part, the anchor.  Equal strings
   have equal anchors, wherever they stand.  The text under a run is a
   segment, and inside a copied passage the segments are the same, too.
2. Of equal segments, the first document keeps its bytes and the others
   lose them.  Only numbers are shuffled for this: anchors and digests.
3. Different segments with the same anchor may still share strings, mostly
   where a copied passage begins or ends.  Their texts are brought together
   and their suffixes sorted; for each one, the previous and the next suffix
   of an earlier document are its longest previous factors, and if either
   agrees on ``length`` bytes, the string is removed.

Bitmaps of fixed size tell the tasks which anchors matter: those seen in
several documents, and those with different segments.  They only save work:
what they let pass is compared exactly.  A segment that several documents of
a batch have is sent on for the first of them only, so that a passage that a
third of all documents share doesn't gather in one task; where very many
different segments share an anchor, they are cut into single strings, which
have keys of their own.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.columns import id_and_bytes, slices
from shelfscope.storage import checkpoint_dir, materialize

PART = 16  # bytes of the parts that anchors are chosen from
MOST_STARTS = 64  # in a segment; longer runs, of repetitive text, are split
BITMAP_BITS = 29
CHUNK_BITS = 20  # the bitmap is put together in chunks of this size
CROWD = 20_000  # segments of an anchor whose suffixes are sorted in one task
BATCH_DOCS = 4096


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, first start positions and ends (exclusive) of the runs of start positions."""
    starts = len(data) - length + 1
    if starts < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    text = np.frombuffer(data, np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(text, 8).view("<u8")[:, 0] if len(text) >= 8 else None
    hashes = words[: len(text) - PART + 1] * np.uint64(0x9E3779B97F4A7C15) + words[PART - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    wide, reach = length - PART + 1, 1
    while reach < wide:  # smallest hash among 1, 2, 4 ... parts
        step = min(reach, wide - reach)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        reach += step
    first = np.concatenate(([0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1))
    ends = np.append(first[1:], starts)
    if (ends - first).max() > MOST_STARTS:
        cuts = [np.arange(a, b, MOST_STARTS) for a, b in zip(first, ends)]
        first = np.concatenate(cuts)
        ends = np.append(first[1:], starts)
    # Smallest hashes have few leading bits set; mixed again, anchors spread evenly.
    return hashes[first] * np.uint64(0x9E3779B97F4A7C15), first, ends


def _repeated_anchors(source: DataFrame, length: int) -> Bitmap:
    """The anchors that several documents may have."""
    chunks = 1 << (BITMAP_BITS - CHUNK_BITS)

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(segments(d, length)[0] >> np.uint64(64 - BITMAP_BITS)) for _, texts in slices([batch]) for d in texts]
            slots, counts = np.unique(np.concatenate(found).astype(np.uint32), return_counts=True)
            slots = np.sort(np.concatenate((slots, slots[counts > 1])))  # twice stands for any number
            edges = np.searchsorted(slots, np.arange(chunks + 1, dtype=np.int64) << CHUNK_BITS)
            parts = [slots[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(chunks)), pa.array(parts, pa.binary())], ["chunk", "slots"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                count = seen.setdefault(chunk, np.zeros(1 << CHUNK_BITS, np.uint8))
                slots = np.frombuffer(data, np.uint32) & np.uint32((1 << CHUNK_BITS) - 1)
                again = slots[1:][slots[1:] == slots[:-1]]
                count[slots] = np.minimum(count[slots] + 1, 2)
                count[again] = 2
        if seen:
            bits = [np.packbits(count > 1, bitorder="little").tobytes() for count in seen.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(bits, pa.binary())], ["chunk", "bits"])

    parts = source.mapInArrow(noted, "chunk long, slots binary").repartition("chunk").mapInArrow(merged, "chunk long, bits binary")
    return _bitmap((row.chunk, np.frombuffer(row.bits, np.uint8)) for row in parts.toLocalIterator())


class Bitmap:
    """A set of anchors by their leading bits, which may have a few more than were put in.  Travels compressed."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __reduce__(self):
        return _unpacked, (zlib.compress(self.bits.tobytes(), 1),)

    def has(self, anchors: np.ndarray) -> np.ndarray:
        slot = anchors >> np.uint64(64 - BITMAP_BITS)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _unpacked(data: bytes) -> Bitmap:
    return Bitmap(np.frombuffer(zlib.decompress(data), np.uint8))


def _bitmap(parts: Iterable[tuple[int, np.ndarray]]) -> Bitmap:
    """The whole bitmap from the packed bits of its chunks; a chunk left out is empty."""
    bits = np.zeros((1 << (BITMAP_BITS - CHUNK_BITS), (1 << CHUNK_BITS) // 8), np.uint8)
    for chunk, part in parts:
        bits[chunk] = part
    return Bitmap(bits.reshape(-1))


def _marked(anchors: DataFrame) -> Bitmap:
    """A bitmap of the given anchors."""
    slot = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    parts = anchors.select(F.shiftright(slot, CHUNK_BITS).alias("chunk"), slot.bitwiseAND(F.lit((1 << CHUNK_BITS) - 1)).cast("int").alias("place"))
    found = parts.groupBy("chunk").agg(F.collect_set("place").alias("places"))

    def packed(places: list[int]) -> np.ndarray:
        flags = np.zeros(1 << CHUNK_BITS, bool)
        flags[places] = True
        return np.packbits(flags, bitorder="little")

    return _bitmap((row.chunk, packed(row.places)) for row in found.toLocalIterator())


def _chosen(ids: list[int], texts: list[bytes], bitmap: Bitmap, length: int):
    """Segments whose anchors a bitmap has: anchor, digest, document's place in the batch, start and size."""
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    for place, data in enumerate(texts):
        anchors, first, ends = segments(data, length)
        keep = bitmap.has(anchors)
        anchors, first, ends = anchors[keep], first[keep], ends[keep] + length - 1
        digests = (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), ends.tolist()))
        values = anchors, np.fromiter(digests, np.uint64, len(anchors)), np.full(len(anchors), place), first, ends - first
        for column, value in zip(columns, values):
            column.append(value)
    return [np.concatenate(c) for c in columns]


def _first_in_batch(keys: tuple[np.ndarray, ...], docs: np.ndarray) -> np.ndarray:
    """For each row, the smallest document of the batch whose rows have the same keys."""
    order = np.lexsort((docs, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = np.empty(len(order), np.int64)
    first[order] = docs[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def _spread(digests: np.ndarray, docs: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Keys that differ from row to row."""
    return (digests ^ docs.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the checkpoint folder, so that later steps read only the columns they need."""
    place = checkpoint_dir(df.sparkSession)
    if place is None:
        return materialize(df)
    path = f"{place}/segments-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _segment_keys(source: DataFrame, length: int) -> DataFrame:
    """Segments that may matter: anchor, doc_id, start, size, first (document with the same segment), mixed and n (of its anchor)."""
    bitmap = source.sparkSession.sparkContext.broadcast(_repeated_anchors(source, length))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches, BATCH_DOCS):
            anchors, digests, places, start, size = _chosen(ids, texts, bitmap.value, length)
            docs = np.array(ids, np.int64)[places]
            first = _first_in_batch((digests, anchors), docs)
            # Rows answered within the batch need no meeting with others: any key will do.
            key = np.where(first < docs, _spread(digests, docs, start), anchors)
            columns = key.view(np.int64), digests.view(np.int64), docs, start, size, first
            names = ["anchor", "digest", "doc_id", "start", "size", "first"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    keys = source.mapInArrow(keyed, "anchor long, digest long, doc_id long, start long, size long, first long")
    of_segment, of_anchor = Window.partitionBy("anchor", "digest"), Window.partitionBy("anchor")
    return (
        keys.repartition("anchor")
        .withColumn("first", F.min("first").over(of_segment))
        .withColumn("mixed", F.min("digest").over(of_anchor) != F.max("digest").over(of_anchor))
        .withColumn("n", F.count("*").over(of_anchor))
        .where("mixed or first < doc_id")
        .drop("digest")
    )


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each place, the nearest earlier place with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(found >= 0)
    while len(open_ := open_[values[found[open_]] >= values[open_]]):
        found[open_] = found[found[open_]]
        open_ = open_[found[open_] >= 0]
    return found


def earlier_strings(parts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What an earlier document has of the segments ``parts``: numbers of segments, starts in them and sizes in bytes."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(parts)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[(np.cumsum(sizes) - sizes)[owner] + start]
    suffixes = np.ascontiguousarray(suffixes).view(f"S{length}")[:, 0]
    order = np.argsort(suffixes, kind="stable")
    ranked, doc = suffixes[order], docs[owner[order]]
    # Neighbours that agree on ``length`` bytes form a run; a longest previous factor outside it is shorter.
    run = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
    before = smaller_before(doc)
    after = len(doc) - 1 - smaller_before(doc[::-1])[::-1]
    known = (before >= 0) & (run[before] == run)
    after[after == len(doc)] = -1
    known |= (after >= 0) & (run[after] == run)
    at = np.sort(order[known])
    which, start = owner[at], start[at]
    new = np.concatenate(([True], (which[1:] != which[:-1]) | (start[1:] != start[:-1] + 1)))[: len(at)]
    runs = np.diff(np.append(np.flatnonzero(new), len(at)))
    return which[new], start[new], runs + length - 1


def _partly_known(source: DataFrame, keys: DataFrame, length: int) -> DataFrame:
    """Spans that an earlier document has inside a different segment: doc_id, start, size."""
    mixed = keys.where("mixed").select("anchor", "n")
    share = source.sparkSession.sparkContext.broadcast
    bitmap, crowded = share(_marked(mixed)), share(_marked(mixed.where(F.col("n") > CROWD)))

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches, BATCH_DOCS):
            anchors, digests, places, start, size = _chosen(ids, texts, bitmap.value, length)
            many = crowded.value.has(anchors)
            if many.any():  # one row for each string, under a key of its own
                strings = size[many] - length + 1
                owner = np.repeat(np.flatnonzero(many), strings)
                at = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
                own = [xxhash.xxh3_64_intdigest(texts[p][a : a + length]) for p, a in zip(places[owner].tolist(), at.tolist())]
                own = np.array(own, np.uint64)
                cut = (own, own, places[owner], at, np.full(len(owner), length))
                anchors, digests, places, start, size = (np.concatenate((c[~many], x)) for c, x in zip((anchors, digests, places, start, size), cut))
            docs = np.array(ids, np.int64)[places]
            first = _first_in_batch((digests, anchors), docs)
            known = first < docs
            # A string that the batch answers is a finding without a text; whole segments of the kind are known already.
            kept = ~known | (size == length)
            key = np.where(known, _spread(digests, docs, start), anchors).view(np.int64)
            places = np.where(known, -1, places)
            parts = [None if p < 0 else texts[p][a : a + n] for p, a, n in zip(*(c[kept].tolist() for c in (places, start, size)))]
            columns = [pa.array(c[kept]) for c in (key, docs, start, size)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], ["anchor", "doc_id", "start", "size", "segment"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = [b for b in (held, batch) if b is not None and b.num_rows]
            if not rows:
                continue
            rows = pa.concat_batches(rows)
            anchors = rows.column(0).to_numpy()
            # The last anchor may go on in the next batch.
            whole = len(anchors) if batch is None else int(np.searchsorted(anchors, anchors[-1]))
            held, rows = rows.slice(whole), rows.slice(0, whole)
            if not whole:
                continue
            answered = rows.column(4).is_null()
            yield rows.filter(answered).select(["doc_id", "start", "size"])
            rows = rows.filter(pc.invert(answered))
            docs, start = rows.column(1).to_numpy(), rows.column(2).to_numpy()
            if len(docs):
                which, at, size = earlier_strings(rows.column(4).to_pylist(), docs, length)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (docs[which], start[which] + at, size)], ["doc_id", "start", "size"])

    found = source.mapInArrow(texts_of, "anchor long, doc_id long, start long, size long, segment binary")
    return found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(searched, "doc_id long, start long, size long")


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Spans of bytes to remove: doc_id, start, size; they may overlap."""
    source = id_and_bytes(docs, "doc_id", "text").where("id is not null")
    keys = _stored(_segment_keys(source, length))
    known = keys.where("first < doc_id").select("doc_id", "start", "size")
    return known.union(_partly_known(source, keys, length))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, removed (maximal spans of bytes) and kept, the remaining bytes.

    Documents are compared as UTF-8 bytes as they are in the input; a null
    text is empty.  What remains may end inside a character.  A document
    without an id has no place in the order: it stays whole, and others
    lose nothing to it.  Rows with the same id are taken to be equal.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    texts = id_and_bytes(docs, "doc_id", "text")
    joined = texts.join(spans, texts["id"] == spans["doc_id"], "left").select("id", "data", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, spans in zip(*(c.to_pylist() for c in batch.columns)):
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["start"] + s["size"]) for s in spans or []):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed = [{"start": a, "end": b} for a, b in merged]
                rows.append({"doc_id": doc, "n_bytes": len(data), "n_removed": len(data) - len(kept), "removed": removed, "kept": kept})
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())]))

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")
