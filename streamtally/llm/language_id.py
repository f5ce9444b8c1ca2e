"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three
characters by rank, counted over all labelled texts. A document's own
n-grams are ranked the same way and compared with each profile: every n-gram
adds the distance between its two ranks, or the largest distance if the
profile lacks it. The nearest profile wins; equal distances go to the
language first in alphabetical order.

Text is lower-cased and everything but letters counts as a word boundary. A
null text or one without a letter is ``und`` (undetermined) with score 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from streamtally.llm.wordhash import slices
from streamtally.sources.sinks import checkpointed

PROFILE_SIZE = 400
#: Bytes of text handled at a time; the n-grams of a slice take about a hundred times as much memory.
SLICE_BYTES = 1 << 18
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, 0 for every other character."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(letters of all texts with single zeros between words, position of each text's first word boundary)."""
    values = [x or "" for x in texts.to_pylist()]
    joined = "\n".join(["", *values, ""])
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    bounds = np.cumsum([0, *[len(x) + 1 for x in values]])
    keep = letters != 0
    keep[1:] |= keep[:-1]
    keep[bounds] = True
    return letters[keep], np.cumsum(keep)[bounds] - 1


def _grams(letters: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of 1 to 3 characters that hold a letter."""
    shift = np.int64(21)
    two = letters[:-1] << shift | letters[1:]
    three = two[:-1] << shift | letters[2:]
    return np.concatenate([letters[letters != 0], two[two != 0], three[three != 0]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            letters, bounds = _codes(part["text"])
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, a, b in zip(part["lang"].to_pylist(), bounds, bounds[1:]):
                by_lang.setdefault(lang, []).append(letters[a : b + 1])
            for lang, parts in by_lang.items():
                grams, counts = np.unique(_grams(np.concatenate(parts)), return_counts=True)
                if lang in totals:
                    known, before = totals[lang]
                    merged, at = np.unique(np.concatenate([known, grams]), return_inverse=True)
                    grams, counts = merged, np.bincount(at, np.concatenate([before, counts])).astype(np.int64)
                totals[lang] = grams, counts
    for lang, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def language_profiles(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, gram, rank) of each language's ``size`` most frequent n-grams, over all rows with text and label."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select("lang", "gram", "rank")


def _identify(profile: list[Row], size: int) -> Callable[[Column], Column]:
    langs = sorted({x.lang for x in profile})
    known = np.unique(np.array([x.gram for x in profile], np.int64))
    ranks = np.full((len(langs), len(known) + 1), -1, np.int64)
    for x in profile:
        ranks[langs.index(x.lang), np.searchsorted(known, x.gram)] = x.rank

    def nearest(letters: np.ndarray) -> tuple[str, float]:
        if not langs or not letters.any():
            return UNDETERMINED, 0.0
        grams, counts = np.unique(_grams(letters), return_counts=True)
        top = grams[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        there = ranks[:, at]
        far = np.where(there < 0, size, np.abs(there - np.arange(len(top)))).sum(axis=1)
        best = int(far.argmin())
        return langs[best], 1 - float(far[best]) / (size * len(top))

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES):
                letters, bounds = _codes(part["text"])
                found += [nearest(letters[a : b + 1]) for a, b in zip(bounds, bounds[1:])]
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["lang_pred", "score"],
            )

    # Otherwise a filter on the result would be moved below it and run the function twice.
    return F.arrow_udf(identify, "lang_pred string, score double").asNondeterministic()


def identify_language(docs: DataFrame, profiles: DataFrame, text_column: str = "text", size: int = PROFILE_SIZE, keep: list[str] | None = None) -> DataFrame:
    """(row, lang_pred, score) per document; ``row`` holds the columns ``keep`` (all by default).

    ``score`` is 1 when the n-grams rank as in the profile and 0 when it has
    none of them. ``profiles`` has ``size`` rows a language and is sent to
    every task. Only texts go to Python and only the answers come back.
    """
    identify = _identify(profiles.collect(), size)
    found = docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"), identify(docs[text_column]).alias("found"))
    return found.select("row", "found.lang_pred", "found.score")


def keep_identified(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``docs`` without those whose language can't be told; rows without a label get the language found.

    Profiles are learned from the labelled rows of ``docs``. A text goes if it
    has no letter, or if it has no label and no n-gram of any profile. Scores
    set no other limit: a profile covers few n-grams of a script with thousands
    of characters, so clean texts in it score low. Without any label there is
    nothing to compare with, and every row with a letter stays.
    """
    profiles = checkpointed(language_profiles(docs, text_column, lang_column))
    found = identify_language(docs, profiles, text_column)
    if profiles.isEmpty():
        clean = docs.where(F.col(text_column).rlike(r"\p{L}"))
    else:
        told = (F.col("score") > 0) | F.col("row")[lang_column].isNotNull()
        labelled = {lang_column: F.coalesce(F.col("row")[lang_column], F.col("lang_pred"))}
        clean = found.where((F.col("lang_pred") != UNDETERMINED) & told).select(
            *[labelled.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
        )
    return clean
