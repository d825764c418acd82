"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's fingerprint has 64 bits: bit k is set if it is set in more than
half of the hashes of the document's word shingles.  Fingerprints that
differ in at most ``radius`` bits are linked, and linked documents form
groups.

Equal fingerprints are merged first.  The distinct ones are sorted into
tiles by the population counts of their four 16-bit quarters; two
fingerprints within the radius have counts that differ by no more than it in
sum, so all other pairs of tiles are skipped.  The remaining pairs are
compared in full with exclusive-or and bit counts.  Of the links found in a
pair of tiles only a spanning forest is passed on, which joins the same
groups without listing every pair of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.columns import id_and_bytes, slices, text_bytes
from shelfscope.llm.components import connected_components
from shelfscope.storage import materialize

#: Fingerprints in a tile at most (about), so that a comparison needs some tens of MB.
TILE_ROWS = 1024
_QUARTERS = 4
_COUNTS = 17  # a 16-bit quarter has 0 to 16 bits set


def fingerprint(data: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer; 0 for a text without words."""
    words = data.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and its fingerprint as a (signed) long.  A null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(prints)], ["doc_id", "fingerprint"])

    return id_and_bytes(docs, id_col, text_col).mapInArrow(hashed, "doc_id long, fingerprint long")


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node that the links (a, b) connect it with."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _compare(radius: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in batch.columns:
                ends, values = column.offsets.to_numpy(), column.values
                sides.append((ends, values.field(0).to_numpy().view(np.uint64), values.field(1).to_numpy()))
            (ends_a, print_a, node_a), (ends_b, print_b, node_b) = sides
            left, right = [], []
            for i in range(batch.num_rows):
                a, b = slice(ends_a[i], ends_a[i + 1]), slice(ends_b[i], ends_b[i + 1])
                near = np.bitwise_count(print_a[a, None] ^ print_b[None, b]) <= radius
                if near.any():
                    x, y = near.nonzero()
                    x, y = _spanning(node_a[a][x], node_b[b][y])
                    left.append(x[x != y])
                    right.append(y[x != y])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return compared


def near_links(prints: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has distinct fingerprints: (fingerprint, node).
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(_QUARTERS)]
    cells = prints.select("fingerprint", "node", F.array(quarters).alias("cell"))
    # There are at most 17^4 cells, however many documents: their counts can be broadcast.
    counts = cells.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiles = materialize(
        cells.join(F.broadcast(counts), "cell")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
        .groupBy("cell", "tile")
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("prints"))
    )
    steps = [s for s in product(range(-radius, radius + 1), repeat=_QUARTERS) if sum(map(abs, s)) <= radius and s >= (0,) * _QUARTERS]
    near = F.explode(F.array(*(F.array(*(F.lit(x) for x in s)) for s in steps)))
    known = tiles.select(F.col("cell").alias("other")).distinct()
    left = (
        tiles.select("cell", "tile", "prints", near.alias("step"))
        .withColumn("other", F.zip_with("cell", "step", lambda c, s: c + s))
        .join(F.broadcast(known), "other", "left_semi")
        .select("cell", "tile", "other", F.col("prints").alias("a"))
    )
    right = tiles.select(F.col("cell").alias("other"), F.col("tile").alias("other_tile"), F.col("prints").alias("b"))
    pairs = left.join(right, "other").where("cell != other or tile <= other_tile").select("a", "b")
    return pairs.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (long) and component_id, the smallest doc_id of its group.

    Every document is returned; one without near copies is its own group.
    Empty and null texts have fingerprint 0 and form a group like any other.
    Rows without a doc_id get the group of equal fingerprints, or null.
    """
    prints = materialize(fingerprints(docs, shingle))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(materialize(near_links(classes.where("node is not null"), radius)))
    labelled = classes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near copies, all columns kept: that with the smallest doc_id.

    Every row is judged by its own text.  Where several rows share the
    smallest doc_id of their group, or no row of a group has an id, one of
    them stays.
    """
    prints = materialize(fingerprints(docs, shingle))
    nodes = materialize(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct())
    groups = connected_components(materialize(near_links(nodes, radius)))
    labels = materialize(
        nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("_group"))
    )
    repeated = prints.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("repeated"))
    first = prints.join(labels, "fingerprint").groupBy("_group").agg(F.min("doc_id").alias("doc_id"))
    first = materialize(
        first.join(repeated, "doc_id", "left").select("_group", "doc_id", F.expr("doc_id is null or repeated is not null").alias("shared"))
    )
    kept = docs.join(first.where("not shared").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    shared = first.where("shared")
    if shared.isEmpty():
        return kept

    @F.arrow_udf("long")
    def own_print(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    rows = docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    rows = rows.select(
        F.col("doc_id").alias("_id"), own_print(text_bytes(F.col("text"))).alias("fingerprint"),
        F.struct(*docs.columns).alias("_row"), F.xxhash64(*docs.columns).alias("_order"),
    )
    # Copies are reduced within each task, so that even a very large group shuffles few rows.
    rows = rows.groupBy("fingerprint", "_id").agg(F.min_by("_row", "_order").alias("_row"), F.min("_order").alias("_order"))
    wanted = shared.select("_group", F.col("doc_id").alias("_first"))
    rows = rows.join(labels, "fingerprint").join(wanted, "_group").where("_id <=> _first")
    chosen = rows.groupBy("_group").agg(F.min_by("_row", "_order").alias("_row"))
    return kept.unionByName(chosen.select("_row.*"))
