"""Document fingerprints from closed syncmers of words.

A run of five words is an anchor when, among the hashes of its two-word parts,
the smallest lies at its first or last place. Whether a run is chosen depends
on its own words alone, so the same passage gives the same anchors wherever
it stands. A fingerprint keeps the smallest distinct anchor hashes; two
fingerprints are alike by the share they have in common.

Everything is built from column expressions. A null text counts as empty and
has no anchors; a text of fewer than five words has one anchor, all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.once import with_columns_once

RUN_WORDS = 5
SKETCH_SIZE = 32


def with_anchors(df: DataFrame, text_column: str = "text", out: str = "anchors") -> DataFrame:
    """``df`` with ``out``: array of (word: position, hash) of each chosen run, in text order."""
    words = F.filter(F.split(F.coalesce(df[text_column], F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = with_columns_once(df, {"_words": F.transform(words, lambda w: F.xxhash64(w))})
    last = F.size("_words") - 2
    pairs = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1))),
    )
    paired = with_columns_once(hashed, {"_pairs": pairs})

    def pair(i: Column) -> Column:
        return F.get("_pairs", i)

    def chosen(i: Column) -> Column:
        return F.least(pair(i), pair(i + 3)) <= F.least(pair(i + 1), pair(i + 2))

    def anchor(i: Column) -> Column:
        return F.struct(i.alias("word"), F.xxhash64(pair(i), pair(i + 1), pair(i + 3)).alias("hash"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - RUN_WORDS, F.lit(0)))
    anchors = (
        F.when(F.size("_words") >= RUN_WORDS, F.transform(F.filter(starts, chosen), anchor))
        .when(F.size("_words") > 0, F.array(F.struct(F.lit(0).alias("word"), F.xxhash64("_words").alias("hash"))))
        .otherwise(F.array().cast("array<struct<word:int,hash:bigint>>"))
    )
    return with_columns_once(paired, {out: anchors}).drop("_words", "_pairs")


def with_fingerprint(df: DataFrame, text_column: str = "text", out: str = "fingerprint", size: int = SKETCH_SIZE) -> DataFrame:
    """``df`` with ``out``: the ``size`` smallest distinct anchor hashes of each text, in order."""
    hashes = F.array_sort(F.array_distinct(F.col("_anchors.hash")))
    return with_columns_once(with_anchors(df, text_column, "_anchors"), {out: F.slice(hashes, 1, size)}).drop("_anchors")


def likeness(a: str, b: str, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common anchors of two fingerprint columns: 0 to 1, and 1 if both are empty."""
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(F.size(smallest) == 0, F.lit(1.0)).otherwise(common / F.size(smallest))


def as_text(fingerprint: str) -> Column:
    """A fingerprint column as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
