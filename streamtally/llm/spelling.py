"""Spelling variants: frequent words that are one edit away from a much more frequent word.

Comparing all words is out of the question, so candidates share a pair of
letters. Bigrams are ordered by how many words have them, rare ones first. A
word's *prefix* is its three rarest bigrams with all ties, its *pivots* are two
bigrams of the prefix that don't overlap. One edit can't touch both pivots, so
two words one edit apart share a bigram that is a pivot of one of them and in
the prefix of the other. Either the edit comes after the first pivot, and the
words are equal up to there, or before the second, and they are equal from
there on. That fixes the bigram's position; of the part with the edit, the
first or the second half is equal too. Words that agree on all this are
verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.stored import stored

#: Latin letters, accented ones included; only A-Z are lower-cased.
LETTERS = r"A-Za-zÀ-ÿ"
_RUN, _GAP = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Characters of a text that are cut into words at once, and rows handed on at once.
_PIECE, _ROWS = 1 << 20, 1 << 16


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces that no word crosses."""
    start = 0
    while len(text) - start > _PIECE:
        gap = _GAP.search(text, start + _PIECE)
        if gap is None:
            break
        yield text[start : gap.start()]
        start = gap.end()
    yield text[start:]


def document_words(docs: DataFrame) -> DataFrame:
    """The different words of every document with their number: (doc_id, word, n). Null texts have none."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (at, word, n)
                for at, text in enumerate(batch["text"])
                for word, n in _word_counts(text.as_py() or "").items()
            )
            while some := list(islice(rows, _ROWS)):
                at, words, numbers = zip(*some)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at)), pa.array(words), pa.array(numbers)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def _word_counts(text: str) -> Counter:
    counts: Counter = Counter()
    for piece in _pieces(text):
        counts.update(_RUN.findall(piece.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")))
    return counts


def frequent_words(found: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """Words of ``document_words`` with at least ``min_chars`` characters and ``min_count`` occurrences: (word, n)."""
    words = found.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def _bigrams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def pivots_and_prefix(word: str, rank: dict[str, tuple[int, str]]) -> tuple[list[int], list[int]]:
    """Positions of a word's two pivots and of its prefix bigrams, by the order ``rank`` of all bigrams.

    The pivots are the pair without overlap that has the smallest numbers of
    words. Going through the prefix from left to right, the best pair that
    ends here joins this bigram with the rarest one that ends before it.
    """
    order = [rank[gram] for gram in _bigrams(word)]
    last = sorted(order)[2]
    prefix = [at for at, key in enumerate(order) if key <= last]
    best, rarest, pair = None, None, []
    waiting: list[int] = []
    for at in prefix:
        while waiting and waiting[0] <= at - 2:
            done = waiting.pop(0)
            if rarest is None or order[done] < order[rarest]:
                rarest = done
        if rarest is not None:
            cost = order[rarest][0] + order[at][0]
            if best is None or cost < best:
                best, pair = cost, [rarest, at]
        waiting.append(at)
    return pair, prefix


def _agreements(word: str, at: int, backwards: bool, size: int) -> tuple[str, str]:
    """What ``word`` must have in common with a word of ``size`` characters, one edit away, if they share the bigram ``at``.

    The words are equal up to the end of the bigram, or with ``backwards``
    from its start. The rest of the other word is cut in halves: the edit lies
    in the second half (first key) or in the first (second key).
    """
    text, at = (word[::-1], len(word) - 2 - at) if backwards else (word, at)
    cut = at + 2 + (size - at - 2) // 2
    where = f"{'<' if backwards else '>'}{size},{at}"
    return f"{where}+{text[:cut]}", f"{where}-{text[: at + 2]} {text[cut + len(word) - size :]}"


def _keys(words: DataFrame) -> DataFrame:
    """Each word with the keys that it looks up (pivots) and those under which it is found (prefix)."""
    letters = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, 2))
    # One row per pair of letters, so the size follows the alphabet, not the corpus.
    grams = words.select(F.explode(F.array_distinct(letters)).alias("gram")).groupBy("gram").count().collect()
    rank = words.sparkSession.sparkContext.broadcast({r.gram: (r["count"], r.gram) for r in grams})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, found = [], []
            for word in batch["word"].to_pylist():
                pivots, prefix = pivots_and_prefix(word, rank.value)
                size = len(word)
                ends = zip(pivots, (False, True))
                asked.append([key for at, back in ends for n in (size - 1, size, size + 1) for key in _agreements(word, at, back, n)])
                found.append([key for at in prefix for back in (False, True) for key in _agreements(word, at, back, size)])
            lists = [pa.array(x, pa.list_(pa.string())) for x in (asked, found)]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *lists], ["word", "n", "asked", "found"])

    return words.select("word", "n").mapInArrow(index, "word string, n long, asked array<string>, found array<string>")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words with exactly one character inserted, deleted or replaced, in both directions.

    ``words`` has different words of four characters or more with their number
    ``n``; the result has (word, n, near, near_n).
    """
    keyed = stored(_keys(words))
    asked = keyed.select("word", "n", F.explode("asked").alias("key")).withColumn("key", F.xxhash64("key"))
    found = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("found").alias("key"))
    pairs = asked.join(found.withColumn("key", F.xxhash64("key")), "key").where(F.levenshtein("word", "near", 1) == 1).drop("key")
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(back).distinct()


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """Every word with the spelling that it is a variant of: (word, form, root, n, n_near, form_n).

    ``form`` is the most frequent near word (on a tie the first in code-point
    order) if it occurs at least ``times`` as often, else null. ``root`` is
    where the forms lead: since numbers grow by that factor from form to form,
    there are few steps, and each round of joins doubles them.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    words = stored(words)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= F.col("n") * times
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    steps = int(words.agg(F.max("n")).first()[0] or 1).bit_length()
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
