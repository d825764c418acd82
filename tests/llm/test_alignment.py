"""Token alignment against a plain version that looks at every byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from shelfscope.llm import queries
from shelfscope.llm.alignment import ByteLevelTokens, irregular_links

TEXTS = [
    None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "Internationalization of   spaces\n \n and\ttabs ", "▁ is no space",
    "été 😀 한국    no-break", "<|endoftext|> and </s> are plain text", "x" * 3000, "antidisestablishmentarianism " * 60, "\x00 zero", " lead", "trail  ", "line\r\nline",
]


def _expected() -> dict[int, tuple]:
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        spelled = ByteLevelTokens(f.read()).bytes
    links: dict[int, list[tuple[int, int]]] = {}
    out: dict[int, tuple] = {}
    for doc, text in enumerate(TEXTS):
        links[doc], out[doc] = [], (0, 0, 0, 0, "")
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts_a = [spelled[i] for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            continue
        # The token of each side that holds a byte.
        at_a, at_b = ([k for k, part in enumerate(parts) for _ in part] for parts in (parts_a, parts_b))
        pairs = sorted(set(zip(at_a, at_b)))
        links[doc] = [(ids_a[i], ids_b[j]) for i, j in pairs]
        ends = sorted(set(accumulate(map(len, parts_a))) & set(accumulate(map(len, parts_b))))
        groups = []
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(at[start:end]))) for ids, at in ((ids_a, at_a), (ids_b, at_b))))
        out[doc] = (len(ids_a), len(ids_b), len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for found in links.values() for pair in found)
    most: dict[int, int] = {}
    for (_, i), n in counts.items():
        most[i] = max(n, most.get(i, 0))
    return {d: (*out[d], sum(counts[p] == most[p[1]] for p in links[d]), sum(counts[p] for p in links[d])) for d in out}


def test_alignment_matches_a_byte_by_byte_version(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.aligned_tokens(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found} == _expected()


def test_rows_without_an_id_repeated_rows_and_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string")
    for name, rows in (("some", docs), ("none", docs.where("false"))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    found = queries.aligned_tokens(spark, f"{tmp_path}/some").collect()
    assert sorted((r.n_a, r.n_best, r.count_sum) for r in found) == [(0, 0, 0), (2, 2, 6), (2, 2, 6), (2, 2, 6)]
    assert queries.aligned_tokens(spark, f"{tmp_path}/none").count() == 0


def test_stretches_of_any_length_are_jumped():
    import numpy as np

    rng = np.random.default_rng(3)
    for chance in (0.0, 0.01, 0.3, 0.9):
        cuts = np.arange(1, 4000)
        # Both sides share all cuts but those that only one of them has.
        side = np.where(rng.random(len(cuts)) < chance, rng.integers(0, 2, len(cuts)), 2)
        side[-1] = 2
        a, b = cuts[side != 1], cuts[side != 0]
        links = list(zip(np.searchsorted(a, cuts), np.searchsorted(b, cuts)))
        single = {(i, j) for i, j in links if a[i] == b[j] and (a[i - 1] if i else 0) == (b[j - 1] if j else 0)}
        found = [list(map(int, x)) for x in irregular_links(a, b)]
        assert list(zip(*found)) == [x for x in links if x not in single]
