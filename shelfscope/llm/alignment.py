"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut the bytes of a text into tokens.  Where a token of each
ends at the same byte, a group ends: the tokens of one side in a group spell
the same bytes as those of the other.  Most groups hold one token of each
side.  Along such a stretch the index of a token differs from that of its
partner by a constant shift, so the two arrays of token ends are compared at
that shift over widths that double, and whole stretches are jumped.  Only
where the ends differ are tokens walked one by one, until both sides meet
again at another shift.

Tokens of both sides whose bytes overlap are linked.  How often a pair of ids
is linked in the whole corpus is counted by blocks of documents, so a pair
that every document has is one row per block and never one row per document.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.llm.columns import id_and_bytes, slices
from shelfscope.storage import new_folder

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Byte-level vocabularies write these characters for the bytes 0 to 255.
_BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}
#: Tokens compared at first when a stretch is probed.
_PROBE = 16
#: A pair of ids is one number: the A id times this, plus the B id.
PAIR = 1 << 20
#: Words remembered by a process, and the characters of the longest; the memory starts anew when it is full.
KNOWN_WORDS, LONG_WORD = 400_000, 64


class ByteLevelTokens:
    """A byte-level BPE tokenizer file; it is given each text after a space."""

    def __init__(self, definition: bytes):
        known = json.loads(definition)
        special = {t["content"] for t in known["added_tokens"]}
        ranks = {bytes(map(_BYTE_OF.get, t)): i for t, i in known["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentence-piece model, which puts a space before each text itself."""

    def __init__(self, definition: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        piece = self.model.id_to_piece
        self.bytes = [
            bytes([int(piece(i)[1:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def irregular_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of overlapping tokens, in order, in all groups but those of one token each.

    ``a`` and ``b`` are the token ends of both sides, ascending, with the same last end.
    """
    ends_a, ends_b = a.tolist(), b.tolist()
    bytes_a, bytes_b = a.astype("<i8").tobytes(), b.astype("<i8").tobytes()
    number = int.from_bytes
    found_a, found_b = [], []
    i = j = 0
    while True:
        width = _PROBE
        here, there = bytes_a[8 * i : 8 * (i + width)], bytes_b[8 * j : 8 * (j + width)]
        while here == there:
            i, j, width = i + width, j + width, 2 * width
            if i >= len(ends_a):
                return np.array(found_a, np.int64), np.array(found_b, np.int64)
            here, there = bytes_a[8 * i : 8 * (i + width)], bytes_b[8 * j : 8 * (j + width)]
        # The lowest bit that differs tells how far the stretch goes.
        other = number(here, "little") ^ number(there, "little")
        same = ((other & -other).bit_length() - 1) >> 6
        i, j = i + same, j + same
        x, y = ends_a[i], ends_b[j]
        found_a.append(i)
        found_b.append(j)
        while x != y:
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
            found_a.append(i)
            found_b.append(j)
        i, j = i + 1, j + 1
        if i == len(ends_a):
            return np.array(found_a, np.int64), np.array(found_b, np.int64)


def _decimal(size: int) -> np.ndarray:
    """The digits of 0 to ``size`` - 1 as characters, with zero bytes in front, and room for one more character."""
    width = len(str(size))
    text = "".join(str(n).rjust(width, "\0") + "\0" for n in range(size))
    return np.frombuffer(text.encode(), np.uint8).reshape(size, width + 1)


class Aligner:
    """Aligns texts; holds both tokenizers."""

    def __init__(self, definition_a: bytes, definition_b: bytes):
        self.sides = ByteLevelTokens(definition_a), PieceTokens(definition_b)
        self.lengths = [np.array([len(t) for t in side.bytes], np.int64) for side in self.sides]
        width = max(len(side.bytes) for side in self.sides)
        self.digits = _decimal(width)
        self.by_word = not any(re.search(r"\S ", token.decode(errors="replace")) for side in self.sides for token in side.bytes)
        self.known_a, self.known_b = {}, {}

    def _spelled(self, texts: list[str]) -> list[tuple[bytes, bytes] | tuple[None, None]]:
        """The packed ids of both sides for each text, or nothing where one of them doesn't spell the text after a space."""
        table_a, table_b = (side.bytes.__getitem__ for side in self.sides)
        return [
            (np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes())
            if b"".join(map(table_a, a)) == b" " + text.encode() == b"".join(map(table_b, b))
            else (None, None)
            for text, a, b in zip(texts, *(side.encode(texts) for side in self.sides))
        ]

    def _tokens(self, texts: list[bytes]) -> tuple[list[int], list[bytes], list[bytes]]:
        """The texts that both sides spell in full, and their packed ids.

        Words are encoded once, unless a token could go on from the word to
        the space after it: where the word ends with white space or is empty.
        """
        split = {k: text.decode().split(" ") for k, text in enumerate(texts) if text}
        if len(self.known_a) > KNOWN_WORDS:
            self.known_a, self.known_b = {}, {}
        new = {word for words in split.values() for word in words if word not in self.known_a}
        alone = [word for word in new if self.by_word and word and len(word) <= LONG_WORD and not word[-1].isspace()]
        self.known_a.update(dict.fromkeys(new))
        for word, (a, b) in zip(alone, self._spelled(alone)):
            self.known_a[word], self.known_b[word] = a, b
        kept = [], [], []
        for k, words in split.items():
            a = list(map(self.known_a.__getitem__, words))
            if None in a:
                a, b = self._spelled([" ".join(words)])[0]
            else:
                a, b = b"".join(a), b"".join(map(self.known_b.__getitem__, words))
            if a is not None:
                for column, value in zip(kept, (k, a, b)):
                    column.append(value)
        return kept

    def align(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Per text: its tokens, groups and links by number, the groups as text, and the linked pairs with their uses."""
        rows = len(texts)
        counts = {name: np.zeros(rows, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        groups, pairs, uses, doc_pairs = [""] * rows, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(rows, np.int64)
        kept, *ids = self._tokens(texts)
        if kept:
            sizes = [np.array([len(i) // 4 for i in side]) for side in ids]
            a, b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in ids)
            # The texts follow each other: the last ends of a text are equal, so no group crosses into the next.
            odd_a, odd_b = irregular_links(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
            single_a, single_b = np.ones(len(a), bool), np.ones(len(b), bool)
            single_a[odd_a], single_b[odd_b] = False, False
            link_a = np.concatenate([np.flatnonzero(single_a), odd_a])
            link_b = np.concatenate([np.flatnonzero(single_b), odd_b])
            # Inside a group one side steps at a time; both step at its end.
            step_a, step_b = np.diff(odd_a), np.diff(odd_b)
            last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
            last_a[odd_a[:-1][(step_a == 1) & (step_b == 0)]] = False
            last_b[odd_b[:-1][(step_b == 1) & (step_a == 0)]] = False

            first_a, first_b = (np.concatenate([[0], np.cumsum(n)]) for n in sizes)
            counts["n_a"][kept], counts["n_b"][kept] = sizes
            counts["n_groups"][kept] = np.add.reduceat(last_a, first_a[:-1], dtype=np.int64)
            text_of = np.repeat(np.arange(len(kept)), sizes[0])[link_a]
            counts["n_links"][kept] = np.bincount(text_of, minlength=len(kept))
            for k, text in zip(kept, self._written(a, b, last_a, last_b, first_a + first_b)):
                groups[k] = text

            found, uses = np.unique((text_of * PAIR + a[link_a]) * PAIR + b[link_b], return_counts=True)
            owner, pairs = np.divmod(found, PAIR * PAIR)
            doc_pairs[kept] = np.bincount(owner, minlength=len(kept))
        offsets = pa.array(np.concatenate([[0], np.cumsum(doc_pairs)]), pa.int32())
        return {name: pa.array(n) for name, n in counts.items()} | {
            "groups": pa.array(groups, pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs, pa.int64())),
            "uses": pa.ListArray.from_arrays(offsets, pa.array(uses, pa.int32())),
        }

    def _written(self, a, b, last_a, last_b, bounds) -> Iterator[str]:
        """The groups of each text, such as ``1,2|7;3|8,9``: ids of both sides in turn, each followed by its mark."""
        ends_a, ends_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (last_a, last_b))
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        place_a = np.arange(len(a)) + ends_b[group_a]
        place_b = np.arange(len(b)) + ends_a[group_b + 1]
        out = np.empty((len(a) + len(b), self.digits.shape[1]), np.uint8)
        out[place_a], out[place_b] = self.digits[a], self.digits[b]
        out[place_a, -1] = np.where(last_a, ord("|"), ord(","))
        out[place_b, -1] = np.where(last_b, ord(";"), ord(","))
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield out[start:end].tobytes().translate(None, b"\0")[:-1].decode()


ALIGNED = (
    "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, uses array<int>"
)


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentence-piece model (B) over each text.

    Per row: doc_id; n_a, n_b, n_groups and n_links; ``groups``, the ids of
    both sides group by group as in ``1,2|7;3|8,9``; the distinct linked id
    pairs (``a * PAIR + b``) with their uses; and the block of documents
    that the row was read with.  Special tokens have no meaning inside texts.
    A text that is null or empty, or that one side can't spell byte by byte,
    has no tokens: zeros and empty values.  Every row is returned, whatever
    its id; other columns are left out.
    """
    shared = []
    for path in (file_a, file_b):
        with open(path, "rb") as f:
            shared.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(shared)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = Aligner(*shared.value), TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            for ids, texts in slices([batch]):
                found = {"doc_id": pa.array(ids, pa.int64()), "block": pa.array([(task << 24) + number] * len(ids), pa.int64())}
                yield pa.RecordBatch.from_pydict(found | aligner.align(texts))

    return id_and_bytes(docs, id_col, text_col).mapInArrow(aligned, ALIGNED)


def _block_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The uses of each pair in each block, as far as its rows lie in one batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        block, pairs, uses = batch.columns
        owner = np.repeat(block.to_numpy(), np.diff(pairs.offsets.to_numpy()))
        pairs, uses = pairs.flatten().to_numpy(), uses.flatten().to_numpy()
        for one in np.unique(owner):
            own = owner == one
            found, at = np.unique(pairs[own], return_inverse=True)
            total = np.bincount(at, uses[own]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), one)), pa.array(found), pa.array(total)], ["block", "pair", "uses"])


def with_link_support(aligned: DataFrame) -> DataFrame:
    """How well the corpus supports the links of each row of an ``align_tokenizers`` frame.

    The count of a pair is the number of links in all rows that hold it.
    ``pairs`` and ``uses`` give way to ``count_sum``, the counts of the row's
    links added up, and ``n_best``, the number of its links whose count is the
    highest that their B id has (ties included).  The frame is stored once in
    the checkpoint folder.
    """
    spark = aligned.sparkSession
    path = new_folder(spark, "alignment")
    aligned.write.parquet(path)
    stored = spark.read.schema(aligned.schema).parquet(path)
    by_block = stored.select("block", "pairs", "uses").mapInArrow(_block_uses, "block long, pair long, uses long")
    counts = by_block.groupBy("pair").agg(F.sum("uses").alias("count"))
    b_id = F.pmod("pair", F.lit(PAIR))
    most = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("most"))
    support = counts.join(most, b_id == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    needed = by_block.select("block", "pair").join(support, "pair")

    own = [f for f in aligned.schema if f.name not in ("pairs", "uses")]
    schema = StructType([*own]).add("n_best", "long").add("count_sum", "long")

    def judged(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, uses = (docs[name].combine_chunks() for name in ("pairs", "uses"))
        ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        at = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        uses = uses.flatten().to_numpy().astype(np.int64)
        out = docs.select([f.name for f in own])
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            sums = np.concatenate([[0], np.cumsum(known[column].to_numpy()[at] * uses)])
            out = out.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]], pa.int64()))
        return out

    return stored.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(judged, schema)
