"""Text-corpus jobs over a folder of tables (documents, benchmark, pages, conversations).

Each function takes (spark, folder) and returns one row per document or
piece, with digests of what its operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import decontaminate, language_id, near_dedup, packing, passages, pii, quality, sharding, warc, whitening
from streamtally.sources.sinks import new_work_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, at 85 % shared shingles."""
    found = near_dedup.near_duplicate_components(_read(spark, folder, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with profiles learned from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    profiles = language_id.language_profiles(docs.where(~held_out))
    found = language_id.identify_language(docs, profiles, keep=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(_read(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and the items concerned."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_matches(docs, _read(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def random_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order, cut into 16 shards of equal row counts."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = sharding.shuffle_into_shards(docs)
    return found.select(
        "row.doc_id",
        (F.coalesce(F.octet_length("row.text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one contains."""
    found = passages.remove_repeated_passages(_read(spark, folder, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, one row per record."""
    files = warc.write_archives(_read(spark, folder, "pages"), new_work_dir(spark, "archives"))
    found = warc.read_archives(files)
    prefix = len(warc.page_urn(None))
    return found.select(
        F.expr(f"try_cast(substring(record_id, {prefix + 1}) as bigint)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr(f"try_cast(substring(refers_to, {prefix + 1}) as bigint)").alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans with the terms that reveal them."""
    found = pii.find_personal_data(_read(spark, folder, "documents"), keep=["doc_id"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "row.doc_id", *[of_kind(k) for k in pii.KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 largest principal components, one row per component."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, model, key="vec_id")
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with the labelled good ones as trusted text."""
    trusted = quality.trusted_documents(_read(spark, folder, "labels"))
    found = quality.judge_quality(_read(spark, folder, "documents"), trusted)
    return found.select("doc_id", *quality.COUNTS, "base_failed", "kept", "score")
