"""Secret scans: find credentials in texts, with built-in Spark functions only.

Three patterns name the base findings: values assigned to a password-like
name, access key ids, and long runs of hexadecimal digits.  The scan adds
strings that look random: a window slides over every long unbroken string,
and where the Shannon entropy of its characters is high for the string's
character class (hexadecimal, letters of one case with digits as in base32,
or general), the windows are reported as one span.  The entropy is kept up to
date from the counts of the character that enters and the one that leaves, so
the time grows in proportion to the string.  An allow-list suppresses added spans that
consist of nothing but harmless parts, such as UUIDs and plain words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]+"

#: Strings that may be secrets by their length and characters.
CANDIDATE = "[A-Za-z0-9+/=_-]{20,}"
#: Those with letters of one case, also inside longer strings joined by punctuation.
ONE_CASE = "(?<![A-Za-z0-9])(?:[a-z0-9]{20,}+|[A-Z0-9]{20,}+)(?![A-Za-z0-9])"
WINDOW = 20
_UNIT = 1 << 32  # units of a bit
#: Character class: its alphabet (without capitals if case says nothing) and the entropy, in bits a character, from
#: which a window counts.  At least 98 % of random strings of 20 characters of the class have it.
CLASSES = {
    "hex": ("0123456789abcdef", 2.9),
    "one case": ("abcdefghijklmnopqrstuvwxyz0123456789", 3.3),
    "general": ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/=_-", 3.5),
}
#: What is removed in turn to see whether a string is harmless.  UUIDs go first.  Where words run together LikeThis, a
#: mark is set between them, and words after a mark go, if they are long enough for one.  Then numbers, times and words
#: go, also those with an abbreviation or a short number at their end.
ALLOWED = (
    ("(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])", ""),
    ("(?<=[a-z])(?=[A-Z])", "~"),
    ("~(?:[A-Z]++[a-z]{2,}+|[A-Z][a-z](?=~[A-Z][a-z]{2}|[^A-Za-z~]|$))", ""),
    (r"(?<![A-Za-z0-9~])(?:\d++(?:T\d*+Z?)?|[A-Z]*+[a-z]*+(?:~[A-Z]++)?\d{0,4}+)(?![A-Za-z0-9~])", ""),
)


def _matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches: array of (start, end, value), in characters from 0."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches has the same order, so lengths add up to positions.
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.length(x["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda s: s["found"])).otherwise(empty)


def _spans(found: Column, kind: str) -> Column:
    """Matches as (start, rank, end, kind), which sorts by start and then in the order of KINDS."""
    return F.transform(
        found,
        lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def _harmless(value: Column) -> Column:
    """Whether nothing but harmless parts and punctuation makes up a string."""
    for pattern, mark in ALLOWED:
        value = F.regexp_replace(value, pattern, mark)
    return ~value.rlike("[A-Za-z0-9]")


def _random_part(match: Column, alphabet: str, least: float, window: int) -> Column:
    """The span from the first to the last window of ``match`` whose entropy is ``least`` or more, or null.

    With counts c of the characters in a window of w, the entropy is
    log2(w) - sum(c log2 c) / w; ``bits`` is that sum, in whole units so that
    it stays exact along strings of any length.  The counts are the characters
    of a short text, one for each of the alphabet, so that a step replaces two
    of them.
    """
    value = F.lower(match["value"]) if alphabet.islower() else match["value"]
    entering = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c) + 1)
    leaving = F.concat(F.array_repeat(F.lit(0), window), entering)
    moves = F.zip_with(entering, F.slice(leaving, 1, F.length(value)), lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    # Terms c log2 c for counts 0 to w, so that a step only looks them up.
    terms = F.array(*(F.lit(round(_UNIT * c * math.log2(c)) if c else 0).cast("long") for c in range(window + 1)))
    at_most = round(_UNIT * window * (math.log2(window) - least)) + window
    zero = ord("0")
    start = F.struct(
        F.lit("0" * (len(alphabet) + 1)).alias("counts"), F.lit(0).cast("long").alias("bits"), F.lit(0).alias("at"),
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"),
    )

    def step(state: Column, move: Column) -> Column:
        new, old, at = move["new"], move["old"], state["at"] + 1
        count = lambda k: F.ascii(F.substring(state["counts"], k, F.lit(1))) - zero
        term = lambda n: F.element_at(terms, n + 1)
        put = lambda counts, k, n: F.overlay(counts, F.char(n + zero), k, F.lit(1))
        more = put(state["counts"], new, count(new) + 1)
        gain = term(count(new) + 1) - term(count(new))
        loss = F.when(old > 0, term(count(old)) - term(count(old) - 1)).otherwise(0)
        bits = state["bits"] + F.when(new == old, 0).otherwise(gain - loss)
        high = (at >= window) & (bits <= at_most)
        return F.struct(
            F.when(new == old, state["counts"]).when(old > 0, put(more, old, count(old) - 1)).otherwise(more).alias("counts"),
            bits.alias("bits"), at.alias("at"),
            F.when(high, F.coalesce(state["first"], at)).otherwise(state["first"]).alias("first"),
            F.when(high, at).otherwise(state["last"]).alias("last"),
        )

    return F.aggregate(
        moves, start, step,
        lambda s: F.when(s["first"].isNotNull(), F.struct(
            (match["start"] + s["first"] - window).alias("start"), (match["start"] + s["last"]).alias("end"),
            F.substring(match["value"], s["first"] - window + 1, s["last"] - s["first"] + window).alias("value"))),
    )


def _scanned(docs: DataFrame, key: Column, text: Column, window: int) -> DataFrame:
    """Per row: key, base and spans, as ``find_secrets`` describes them."""
    source = docs.select(key.alias("key"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    found = source.select(
        "key",
        F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= 6).alias("assign"),
        F.filter(_matches(text, ACCESS), lambda m: m["end"] - m["start"] >= 20).alias("access"),
        # Shorter runs can't pass and needn't be listed: a run of 24 or more is found whole either way.
        _matches(text, "(?<![0-9a-f])[0-9a-f]{24,}").alias("hex"),
        F.filter(_matches(text, ONE_CASE), lambda m: ~_harmless(m["value"])).alias("one_case"),
        F.filter(_matches(text, CANDIDATE), lambda m: ~m["value"].rlike("^([a-z0-9]+|[A-Z0-9]+)$") & ~_harmless(m["value"])).alias("general"),
    )
    is_hex = lambda m: m["value"].rlike("^([0-9a-f]+|[0-9A-F]+)$")
    candidates = {"hex": F.filter("one_case", is_hex), "one case": F.filter("one_case", lambda m: ~is_hex(m)), "general": F.col("general")}
    parts = {name: F.transform(candidates[name], lambda m: _random_part(m, *CLASSES[name], window)) for name in CLASSES}
    base = F.concat(*(_spans(F.col(kind), kind) for kind in KINDS[:3]))
    found = found.select("key", F.array_sort(base).alias("base"), F.concat(*parts.values()).alias("random"))
    found = found.select("key", "base", F.filter("random", lambda r: r.isNotNull() & ~_harmless(r["value"])).alias("random"))
    inside = lambda r, s: (s["start"] <= r["start"]) & (r["end"] <= s["end"])
    # A string of one case can lie in a longer random one, which then stands for both.
    longer = lambda r, s: inside(r, s) & (s["end"] - s["start"] > r["end"] - r["start"])
    added = F.array_distinct(F.filter("random", lambda r: ~F.exists("base", lambda b: inside(r, b)) & ~F.exists("random", lambda s: longer(r, s))))
    return found.select("key", "base", F.array_sort(F.concat("base", _spans(added, "entropy"))).alias("spans"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, base and spans, arrays of (start, rank, end, kind) in reading order.

    Positions count characters from 0, the end is exclusive.  ``base`` has
    the findings of the three patterns, ``spans`` these and the random
    strings outside them.  A null or empty text has none.
    """
    return _scanned(docs, docs[id_col], docs[text_col], window).withColumnRenamed("key", "doc_id")


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(state: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["kept"], gap).alias("kept"))

    rest = lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def without_secrets(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """All rows and columns, with secrets in ``text`` replaced and ``n_chars`` counted anew where that happens.

    The whole row travels with its findings, so repeated and missing ids
    change nothing, and the texts are not shuffled.
    """
    row, changed = F.col("key"), F.size("spans") > 0
    # As the row of a generator, the new text is worked out once and not again for its length.
    clean = F.explode(F.array(F.when(changed, redacted(row["text"], F.col("spans"))).otherwise(row["text"])))
    marked = _scanned(docs, F.struct(*docs.columns), docs["text"], window).select("key", changed.alias("changed"), clean.alias("clean"))
    kept = {"text": F.col("clean"), "n_chars": F.when(F.col("changed"), F.length("clean")).otherwise(row["n_chars"] if "n_chars" in docs.columns else None)}
    return marked.select(*(kept[c].cast(docs.schema[c].dataType).alias(c) if c in kept else row[c].alias(c) for c in docs.columns))
