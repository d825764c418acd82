"""A manifest of a dataset as hash trees, and proofs that a row belongs to it.

Every row has a digest, its leaf.  The leaves of a part of the dataset (such
as a language) stand in order, and every run of ``arity`` digests is hashed
to one, level by level, until one is left; the parts' digests are hashed in
the same way to the root.  Whoever knows the root can check any row with the
digests beside its path, its proof.

The trees are stored by content: a record leads from a digest to its
children.  Records of several levels lie together in a bundle under their
topmost digest, so a tree of a billion leaves is five bundles deep.  A proof
is read off by going down from the root: the digits of the leaf's rank choose
a child at every level, and the children not chosen are kept.  Reversed, they
lead from the leaf to the root.  Requests for leaves in the same bundle go down
together, so the root's bundle is read once however many leaves are asked for.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ranking import distributed_row_number
from shelfscope.storage import materialize

#: Leaves under one bundle, at most.
BUNDLE = 64
_BUNDLE_TYPE = "struct<digest: string, height: int, records: array<struct<digest: string, children: array<string>>>>"
_STEPS = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns as text, each after its length in bytes and a colon; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _levels(arity: int) -> int:
    """Levels of a bundle."""
    levels = 1
    while arity ** (levels + 1) <= BUNDLE:
        levels += 1
    return levels


def build_trees(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Hash the nodes (tree, at, digest) of each tree, which ``at`` counts from 0.

    Returns one frame of bundles per storey, the leaves' first: tree, at,
    digest, height and records.  The last has one bundle per tree, whose
    digest is the tree's.
    """
    levels = _levels(arity)
    width = arity**levels

    @F.arrow_udf(_BUNDLE_TYPE)
    def bundled(digests: pa.Array, places: pa.Array) -> pa.Array:
        found = []
        for row, at in zip(digests.to_pylist(), places.to_pylist()):
            records, height = [], 0
            # A last bundle with few leaves is as high as the others; only a tree's sole bundle may be lower.
            while height < levels and (at > 0 or len(row) > 1):
                runs = [row[i : i + arity] for i in range(0, len(row), arity)]
                row = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
                records += [{"digest": digest, "children": run} for digest, run in zip(row, runs)]
                height += 1
            found.append({"digest": row[0], "height": height, "records": records})
        text = pa.string()
        record = pa.struct([("digest", text), ("children", pa.list_(text))])
        return pa.array(found, pa.struct([("digest", text), ("height", pa.int32()), ("records", pa.list_(record))]))

    last = nodes.agg(F.max("at")).first()[0] or 0
    storeys = []
    while not storeys or last > 0:
        place = F.floor(F.col("at") / width).alias("at")
        groups = nodes.groupBy("tree", place).agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("nodes"))
        storeys.append(materialize(groups.select("tree", "at", bundled("nodes.digest", "at").alias("top")).select("tree", "at", "top.*")))
        nodes, last = storeys[-1], last // width
    return storeys


def paths_down(storeys: list[DataFrame], start: DataFrame, requests: DataFrame, arity: int) -> DataFrame:
    """Go down from each tree's digest to each requested leaf (tree, at, request).

    ``start`` has one row per tree: tree, digest, ``path`` (the way that led
    to it) and ``known``, which is handed on.  Returns known, request,
    ``digest`` (the leaf that the way ends at) and ``path``, to which every
    level added the siblings before and after the node, joined.
    """
    width = arity ** _levels(arity)

    @F.arrow_udf(f"array<struct<digest: string, steps: {_STEPS}>>")
    def descended(digests: pa.Array, heights: pa.Array, records: pa.Array, slots: pa.Array) -> pa.Array:
        found = []
        for top, height, stored, wanted in zip(*(c.to_pylist() for c in (digests, heights, records, slots))):
            children = {r["digest"]: r["children"] for r in stored}
            ways = []
            for slot in wanted:
                node, steps = top, []
                for level in reversed(range(height)):
                    run, digit = children[node], slot // arity**level % arity
                    steps.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1 :])})
                    node = run[digit]
                ways.append({"digest": node, "steps": steps})
            found.append(ways)
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        return pa.array(found, pa.list_(pa.struct([("digest", pa.string()), ("steps", pa.list_(step))])))

    reached = start.withColumn("at", F.lit(0).cast("long"))
    for storey in reversed(range(len(storeys))):
        below = F.floor(F.col("at") / width**storey)
        asked = requests.select("tree", below.alias("below"), *(["request"] if storey == 0 else []))
        asked = (asked if storey == 0 else asked.distinct()).withColumn("slot", F.col("below") % width)
        asked = asked.groupBy("tree", F.floor(F.col("below") / width).alias("at")).agg(
            F.collect_list(F.struct(*(c for c in asked.columns if c != "tree"))).alias("asked")
        )
        # Equal bundles are stored once and serve every place that refers to them.
        records = storeys[storey].select("digest", "height", "records").dropDuplicates(["digest"])
        ways = descended("digest", "height", "records", "asked.slot").alias("ways")
        found = reached.join(asked, ["tree", "at"]).join(records, "digest").select("tree", "known", "path", "asked", ways)
        found = found.select("tree", "known", "path", F.explode(F.arrays_zip("asked", "ways")).alias("one"))
        reached = found.select(
            "tree", "known", F.col("one.asked.below").alias("at"), F.col("one.ways.digest").alias("digest"),
            F.concat("path", "one.ways.steps").alias("path"), *(["one.asked.request"] if storey == 0 else []),
        )
    return reached.select("known", "request", "digest", "path")


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """The nodes with their place ``at`` in their tree."""
    placed = distributed_row_number(nodes, ["tree"], [F.col(c).asc_nulls_first() for c in order], "number")
    return materialize(placed.withColumn("at", F.col("number") - 1))


def prove_rows(rows: DataFrame, arity: int = 2) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's present digest against its root.

    ``rows`` has ``part`` (text), ``key`` (the order within the part), ``leaf``
    (the digest that the manifest records) and ``present`` (the digest of the
    row as it is now).  Returns key, leaf, subroot (the part's digest), root,
    ``path`` (the siblings before and after, from the leaf to the root),
    folded_root (worked out from ``present`` and the path) and verified
    (whether it is the root).

    A null part is a part of its own and comes first; null keys come first
    within a part, and repeated keys follow the order of their digests.
    Without rows there is no root and no result.
    """
    rows = materialize(
        rows.select(F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("")).alias("tree"), "key", "leaf", "present")
    )
    nodes = _numbered(rows.withColumn("digest", F.col("leaf")), ["key", "leaf", "present"])
    trees = build_trees(nodes.select("tree", "at", "digest"), arity)
    parts = _numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest"), ["part"])
    top = build_trees(parts.select("tree", "at", "digest"), arity)

    root = top[-1].select("tree", "digest", F.array().cast(_STEPS).alias("path"), F.col("digest").alias("known"))
    found = paths_down(top, root, parts.select("tree", "at", F.struct("part").alias("request")), arity)
    known = F.struct(F.col("digest").alias("subroot"), F.col("known").alias("root")).alias("known")
    found = materialize(found.select(F.col("request.part").alias("tree"), "digest", "path", known))
    found = paths_down(trees, found, nodes.select("tree", "at", F.struct("key", "present").alias("request")), arity)
    found = found.select("request.key", F.col("digest").alias("leaf"), "known.*", F.reverse("path").alias("path"), "request.present")
    folded = F.aggregate("path", F.col("present"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
    return found.withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root")).drop("present")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
