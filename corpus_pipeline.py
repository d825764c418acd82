"""Prepare a folder of documents for training, in stages.

STAGES lists (name, function) in order.  Each function takes (spark, docs,
folder) and returns the documents that go on, changed where the stage says
so; the last returns where every piece of every document goes in the packed
training sequences.  ``run`` writes what each stage returns before the next
one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm.contamination import without_contaminated
from shelfscope.llm.packing import pack_documents
from shelfscope.llm.quality import without_low_quality
from shelfscope.llm.queries import LEAST_QUALITY, default_tokenizer
from shelfscope.llm.secrets import without_secrets
from shelfscope.llm.simhash import without_near_duplicates
from shelfscope.storage import checkpoint_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality, judged by their likeness to labelled ones."""
    return without_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; what they return is kept in the checkpoint folder."""
    place = checkpoint_dir(spark)
    if place is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/corpus-{uuid.uuid4().hex}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
