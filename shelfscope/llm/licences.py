"""Finding licence names and licence notices in documents.

Every name and notice is a sequence of words, and an index leads from a word
to the sequences that hold it and its position there.  Words are weighed by
how few documents of the corpus have them.  Every sequence has a key phrase
that must be there; a name is its own.  In a document, only words that are the
rarest of some key phrase are looked up, the rarest first: each gives the
places where the sequence would have to start.  The rest of the phrase must
then stand at the same relative positions, and so must most of a notice, so
that a changed name or a typing error doesn't hide it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.columns import id_and_bytes, slices
from shelfscope.llm.contamination import words_of

#: Names of licences, with their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Standard notices: label, notice and the phrase in it that must be there.
NOTICES = [
    ("agpl", "GNU Affero General Public License", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at", "except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "use in source and binary forms"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer", "retain the above copyright notice"),
    ("cc-by-nc", "CC BY-NC", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA", "CC BY-SA"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution", "Creative Commons Attribution"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "GNU General Public License"),
    ("gpl-2.0", "GNU General Public License, version 2", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3", "GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    ("lgpl", "GNU Lesser General Public License", "GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge, to any person obtaining a copy"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "Mozilla Public License"),
]

#: The least weight of a notice's words that must be in place.
LEAST_SHARE = 0.8


class Sequence(NamedTuple):
    label: str
    words: list[bytes]
    #: Positions of the words that must be in place.
    key: range
    is_name: bool


def sequences_of(names: Mapping[str, str], notices: list[tuple[str, str, str]]) -> list[Sequence]:
    """Names and notices as words."""
    found = []
    for name, label in names.items():
        words = words_of(name.encode())
        found.append(Sequence(label, words, range(len(words)), True))
    for label, notice, phrase in notices:
        words, key = words_of(notice.encode()), words_of(phrase.encode())
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        found.append(Sequence(label, words, range(start, start + len(key)), False))
    return found


class LicenceIndex:
    """Finds sequences by the rarest word of their key phrase; ``rarity`` weighs every word of them."""

    def __init__(self, sequences: list[Sequence], rarity: Mapping[bytes, float]):
        self.sequences, self.rarity = sequences, rarity
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, sequence in enumerate(sequences):
            rarest = max(sequence.key, key=lambda i: rarity[sequence.words[i]])
            self.postings[sequence.words[rarest]].append((number, rarest))
        self.entries = frozenset(self.postings)

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(sequence, start, share of its weight in place) for every place where one stands."""
        present = self.entries.intersection(words)
        if not present:
            return []
        places = defaultdict(list)
        for i, word in enumerate(words):
            if word in present:
                places[word].append(i)
        starts = {
            (number, i - at)
            for word in sorted(present, key=self.rarity.__getitem__, reverse=True)
            for number, at in self.postings[word]
            for i in places[word]
        }
        return sorted((n, start, share) for n, start in starts if (share := self._share(words, self.sequences[n], start)))

    def _share(self, words: list[bytes], sequence: Sequence, start: int) -> float:
        """The weight of the words in place, or 0 if too little or the key phrase is not there."""
        own, key = sequence.words, sequence.key
        if start + key.start < 0 or words[start + key.start : start + key.stop] != own[key.start : key.stop]:
            return 0.0
        if len(key) == len(own):
            return 1.0
        weight = total = 0.0
        for i, word in enumerate(own, start):
            total += self.rarity[word]
            if 0 <= i < len(words) and words[i] == word:
                weight += self.rarity[word]
        return weight / total if weight >= LEAST_SHARE * total else 0.0


def word_rarity(docs: DataFrame, vocabulary: frozenset[bytes], id_col: str = "doc_id", text_col: str = "text") -> dict[bytes, float]:
    """The inverse document frequency of each word of ``vocabulary`` in all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Counter(), 0
        for ids, texts in slices(batches):
            total += len(ids)
            for text in texts:
                found.update(vocabulary.intersection(words_of(text)))
        found[None] = total
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "docs"])

    rows = id_and_bytes(docs, id_col, text_col).mapInArrow(counted, "word binary, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    known = {r.word and bytes(r.word): r.docs for r in rows.collect()}  # one row per word of the vocabulary
    total = known.get(None, 0)
    return {word: math.log(1 + (1 + total) / (1 + known.get(word, 0))) for word in vocabulary}


def find_licences(
    docs: DataFrame,
    names: Mapping[str, str] = NAMES,
    notices: list[tuple[str, str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: doc_id, n_words, names and notices, each an array of (label, start, words, share).

    Words are runs of letters, digits and non-ASCII characters, compared
    without regard to the case of A-Z; ``start`` counts them from 0.  Every
    place of a name is listed.  A notice is listed where its key phrase and
    words of at least LEAST_SHARE of its weight are in place; ``share`` is that
    weight.  A null or empty text has no words.  Every row is returned,
    whatever its id; other columns are left out.
    """
    sequences = sequences_of(names, notices)
    rarity = word_rarity(docs, frozenset(w for s in sequences for w in s.words), id_col, text_col)
    place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int32()), ("share", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex(sequences, rarity)
        for ids, texts in slices(batches):
            sizes, named, noticed = [], [], []
            for text in texts:
                words = words_of(text)
                sizes.append(len(words))
                found = [(sequences[n], start, share) for n, start, share in index.find(words)]
                for column, is_name in ((named, True), (noticed, False)):
                    column.append([(s.label, start, len(s.words), share) for s, start, share in found if s.is_name == is_name])
            columns = zip((ids, sizes, named, noticed), (pa.int64(), pa.int64(), pa.list_(place), pa.list_(place)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "n_words", "names", "notices"])

    places = "array<struct<label: string, start: long, words: int, share: double>>"
    return id_and_bytes(docs, id_col, text_col).mapInArrow(scanned, f"doc_id long, n_words long, names {places}, notices {places}")
