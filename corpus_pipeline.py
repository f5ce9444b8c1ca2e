"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists (name, function); each function takes (spark, docs, folder
of tables) and returns what the next one works on. All but the last return
the columns of ``documents``. ``run`` writes every stage's result to the
session's shared folder and reads it back, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm.decontaminate import remove_benchmark_text
from streamtally.llm.language_id import keep_identified
from streamtally.llm.near_dedup import drop_near_duplicates
from streamtally.llm.packing import pack_documents
from streamtally.llm.pii import redact_personal_data
from streamtally.sources.sinks import new_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; profiles come from the labelled documents."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of benchmark items."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
