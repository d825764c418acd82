"""Each operator applied to a folder of tables: functions of (spark, folder).

The tables are ``<folder>/<name>.parquet``.  The operators return texts,
spans or positions; these queries reduce them to counts and digests that are
easy to compare between runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import alignment, archives, chat, contamination, extraction, licences, packing, quality, repeats, secrets, simhash, topk
from shelfscope.storage import checkpoint_dir

#: Documents that score less are taken to be of low quality.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    """The tokenizer file used when none is named."""
    return _tokenizer("word_bpe_49k.json")


def _hex64(value: str) -> F.Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", _hex64("fingerprint").alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of findings of each pattern and the places of all secrets."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its quality score and whether it would be kept."""
    docs = _table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality.fit_quality_model(docs, _table(spark, folder, "labels")))
    return scores.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of which benchmark items."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )


def speaker_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extraction.extract_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = topk.integer_vectors(_table(spark, folder, "embeddings"))
    found = topk.top_k(vectors, F.col("id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives that are written to the checkpoint folder first."""
    place = checkpoint_dir(spark)
    if place is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    target = f"{place if '://' in place else place.replace('file:', 'file://')}/archives-{uuid.uuid4().hex}"
    packages = archives.write_packages(_table(spark, folder, "pages"), target)
    return archives.read_packages(packages, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes removed because an earlier document has the same 50 bytes, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers match, and how common their links are in all documents."""
    found = alignment.align_tokenizers(_table(spark, folder, "documents"), *map(_tokenizer, ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    support = alignment.with_link_support(found.withColumn("groups_sha256", digest).drop("groups"))
    return support.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where licences are named, and the labels of all names and notices in it."""
    found = licences.find_licences(_table(spark, folder, "documents"))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    everything = F.concat("names", "notices")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
        labels(F.col("names.label")).alias("base_labels"), labels(everything["label"]).alias("labels"),
        F.coalesce(F.array_max(everything["share"]), F.lit(0.0)).alias("score"),
    )
