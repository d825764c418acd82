"""Token ids of texts by a public tokenizer, with a memory for words.

Words repeat, and a tokenizer that drops white space treats each blank-
separated word alone.  Such words are encoded once per task process and
looked up afterwards, which is several times faster than encoding whole
texts and gives the same ids.  Punctuation at a word's end is encoded apart,
unless the word holds one of the tokenizer's added tokens, such as
<|endoftext|>, which must stay whole.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

#: Words remembered by a process; the memory starts anew when it is full.
KNOWN_WORDS = 600_000
_TAIL = re.compile(rb"^(.*[A-Za-z0-9])([^A-Za-z0-9\s'\x80-\xff]+)$", re.S)
_PROBE = "The cat's no. 12, (éa) sat\n on\tit...  OK!"


class TextEncoder:
    """Encodes UTF-8 texts to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        one = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = one(_PROBE) == [i for word in _PROBE.split() for i in one(word)]
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Added tokens are looked for before words are split, some of them after lower-casing.
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.I)
        self.by_word &= not any(len(t.split()) != 1 or t != t.strip() for t in added)
        self.letters = self._letters() if self.by_word else {}
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+") if self.letters else re.compile(r"(?!)")
        self.plain_added = any(map(self.plain.fullmatch, added))

    def _letters(self) -> dict[int, str]:
        """Latin letters that the tokenizer maps one by one before merging, with their images."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return {}
        found = {}
        for c in filter(str.isalpha, map(chr, range(0x41, 0x100))):
            parts = splitter.pre_tokenize_str(normalizer.normalize_str(c))
            if len(parts) == 1:
                found[ord(c)] = parts[0][0]
        text = "".join(map(chr, found))
        whole = splitter.pre_tokenize_str(normalizer.normalize_str(text))
        return found if len(whole) == 1 and whole[0][0] == text.translate(found) else {}

    def _encode(self, words: list[bytes]) -> None:
        """Encode words and remember them; words of plain letters skip the tokenizer's text handling."""
        rest = []
        for word in words:
            text = word.decode()
            if self.plain.fullmatch(text) and not (self.plain_added and self.added.search(text)):
                ids = [t.id for t in self.tokenizer.model.tokenize(text.translate(self.letters))]
                self.known[word] = np.array(ids, "<u4").tobytes()
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
            return [np.array(f.ids, "<u4").tobytes() for f in found]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [t.split() for t in texts]
        known = self.known
        new = {word for words in split for word in words if word not in known}
        tails = {word: m.groups() for word in new if (m := _TAIL.match(word)) and not self.added.search(word.decode())}
        parts = {part for pair in tails.values() for part in pair if part not in known}
        self._encode(list((new - tails.keys()) | parts))
        for word, (stem, tail) in tails.items():
            known[word] = known[stem] + known[tail]
        return [b"".join(map(known.__getitem__, words)) for words in split]
