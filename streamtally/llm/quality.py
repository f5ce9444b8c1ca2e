"""Quality rules: simple counts of a text, and how much it reads like trusted text.

The counts (words, symbols, repeated lines, repeated runs of words) reject
texts that are too short or mostly repetition. For the rest a language model
of hashed n-grams decides: the log-likelihood ratio between the trusted
documents and the whole corpus, both as multinomials over buckets of byte
n-grams, per n-gram of the text. Junk has n-grams that the corpus knows and
trusted text doesn't, so it scores far below zero; clean text scores about
zero. Every document is judged by the same threshold, nothing is sampled.

Null and empty texts have no words and fail. Log ratios are whole multiples of
2**-20, so equal texts have equal scores in whatever batch they come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.wordhash import WHITE_SPACE, Words, slices, words_of

SYMBOLS = b"#*$%&|<>"
#: Bytes per n-gram, and the power of two of hash buckets; both models fit in a megabyte.
GRAM = 4
BUCKET_BITS = 16
_UNIT = 2**20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _totals(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marked`` between consecutive ``bounds``."""
    sums = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=sums[1:])
    return np.diff(sums[bounds])


def _repeated(owner: np.ndarray, hashes: np.ndarray, first_too: bool) -> np.ndarray:
    """Which hashes occur more than once for their owner; without ``first_too`` the earliest of each is left out."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    found = np.zeros(len(hashes), bool)
    found[order[1:]] = same
    if first_too:
        found[order[:-1]] |= same
    return found


def _duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    lines = words_of(texts, separators=b"\n")
    word_before = np.searchsorted(words.start, lines.start)
    with_word = np.searchsorted(words.start, lines.end) > word_before
    owner = np.repeat(np.arange(len(texts)), lines.counts())[with_word]
    return np.bincount(owner[_repeated(owner, lines.hashes[with_word], first_too=False)], minlength=len(texts))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside runs of three words that occur twice or more in it."""
    at, hashes = words.runs(3)
    owner = np.searchsorted(words.first, at, side="right") - 1
    at = at[_repeated(owner, hashes, first_too=True)]
    marked = np.zeros(len(words.hashes), bool)
    for step in range(3):
        marked[at + step] = True
    return _totals(marked, words.first)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS``, one number per text."""
    words = words_of(texts)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    starts_character = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=starts_character[1:])
    lengths = starts_character[words.end] - starts_character[words.start]
    return {
        "n_words": words.counts(),
        "word_chars": _totals(lengths, words.first),
        "n_symbols": _totals(is_symbol[words.data], words.offsets),
        "n_dup_lines": _duplicate_lines(texts, words),
        "n_repeat_words": _repeated_words(words),
    }


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(buckets of all n-grams of the texts in order, bounds of each text's n-grams)."""
    words = words_of(texts, separators=b"")
    data, n = words.data, max(len(words.data) - GRAM + 1, 0)
    grams = np.zeros(n, np.uint32)
    for i in range(GRAM):
        grams = (grams << np.uint32(8)) | data[i : i + n]
    inside = np.ones(len(data), bool)
    for back in range(1, GRAM):
        at = words.offsets[1:] - back
        inside[at[at >= words.offsets[:-1]]] = False
    counts = _totals(inside, words.offsets)
    buckets = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return buckets[inside[:n]], np.concatenate([[0], np.cumsum(counts)])


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every bucket, trusted documents against all, in units of 2**-20.

    ``trusted`` holds the ``doc_id`` of trusted documents, few enough to be
    sent to every task. The counts cover the whole texts of all documents; a
    task adds its own up, so at most one row per bucket and task is shuffled.
    """
    marks = F.broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True)))
    texts = docs.select("doc_id", "text").join(marks, "doc_id", "left").select("text", F.col("trusted").isNotNull().alias("trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << BUCKET_BITS
        every, good = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, bounds = gram_buckets(part["text"])
                every += np.bincount(buckets, minlength=size)
                of_good = np.repeat(part["trusted"].to_numpy(zero_copy_only=False), np.diff(bounds))
                good += np.bincount(buckets[of_good], minlength=size)
        there = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (there, every[there], good[there])], ["bucket", "every", "good"])

    counted = texts.mapInArrow(count, "bucket long, every long, good long").groupBy("bucket").agg(F.sum("every"), F.sum("good"))
    # At most 2 ** BUCKET_BITS rows, however large the corpus.
    table = np.array([tuple(r) for r in counted.collect()], np.int64).reshape(-1, 3)
    every, good = np.ones((2, 1 << BUCKET_BITS))
    every[table[:, 0]] += table[:, 1]
    good[table[:, 0]] += table[:, 2]
    if not table[:, 2].any():
        return np.zeros(1 << BUCKET_BITS, np.int64)
    return np.rint((np.log(good / good.sum()) - np.log(every / every.sum())) * _UNIT).astype(np.int64)


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_score: float = -0.8,
) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` of every document.

    ``base_failed`` tells fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated runs. Other documents are
    kept if their mean log ratio per n-gram is ``min_score`` or more. Clean
    text scores about 0, and -0.6 in a language with few trusted documents;
    text full of marks or repetition scores -1 to -3.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))
    schema = T.StructType(
        [docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("score", T.DoubleType())]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = text_counts(part["text"])
                buckets, bounds = gram_buckets(part["text"])
                total = _totals(ratios.value[buckets], bounds)
                score = total / _UNIT / np.maximum(np.diff(bounds), 1)
                columns = [part["doc_id"], *[pa.array(counts[c].astype(np.int64)) for c in COUNTS], pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent
    judged = docs.select("doc_id", "text").mapInArrow(judge, schema)
    return judged.withColumn("base_failed", (F.col("n_words") < min_words) | repeated).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score)
    )


def trusted_documents(labels: DataFrame, limit: int = 200_000) -> DataFrame:
    """Ids of documents labelled good and not toxic: all, or a fixed random choice of ``limit``, which bounds the broadcast."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
