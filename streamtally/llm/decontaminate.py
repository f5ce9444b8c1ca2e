"""Benchmark text inside training documents, found with a suffix automaton.

All test items go into one automaton over words, whose states stand for every
word sequence that occurs in any item. A document is streamed through it word
by word; the length of the longest match ending at each word tells whether a
whole window (``window`` consecutive item words, or a shorter item as a whole)
ends there. Words covered by such a window are hit.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. The items are the query set: they are read in blocks of bounded
size, each block's automaton is sent to the tasks, and every document meets
every block. Null or wordless documents have no hits; null or wordless items
match nothing; an item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.wordhash import slices, words_of
from streamtally.sources.sinks import checkpointed

SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
WINDOW_WORDS = 10
#: Share of a document that an item shorter than a window must make up to be removed.
SHORT_ITEM_SHARE = 0.8
#: Item text in one automaton; its states take a few hundred times as much memory.
BLOCK_BYTES = 512 * 1024

SPAN = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_SPANS = "array<struct<first_word:int,end_word:int,start:int,end:int>>"


class ItemAutomaton:
    """Suffix automaton of several word sequences with the items whose windows each state completes."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            at = 0
            for word in words:
                at = self._extend(at, word)
        #: Per state: (window length, ids of the items with that window) of the windows it stands for.
        self.complete: list[list[tuple[int, set]]] = [[] for _ in self.step]
        self.window_lengths: set[int] = set()
        for item_id, words in items:
            size = min(window, len(words))
            if not size:
                continue
            self.window_lengths.add(size)
            at = 0
            for i, word in enumerate(words):
                at = self.step[at][word]
                if i + 1 >= size:
                    self._note(at, size, item_id)
        self.nearest = [-1] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.nearest[state] = state if self.complete[state] else self.nearest[self.link[state]]

    def _state(self, step: dict[bytes, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state for ``parent``'s longest sequence plus ``word``, parted from longer ones if need be."""
        child = self.step[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(dict(self.step[child]), self.link[child], self.length[parent] + 1)
        self.link[child] = copy
        while parent != -1 and self.step[parent].get(word) == child:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def _note(self, state: int, size: int, item_id: str | None) -> None:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        for known, ids in self.complete[state]:
            if known == size:
                ids.add(item_id)
                return
        self.complete[state].append((size, {item_id}))

    def windows_in(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(position after the last word, window length, item ids) of all windows in ``words``."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.step[state]:
                state = self.step[state][word]
                matched += 1
            at = self.nearest[state]
            while at > 0:
                for size, ids in self.complete[at]:
                    if size <= matched:
                        yield end, size, ids
                at = self.nearest[self.link[at]]


def _item_words(texts: list[str | None]) -> list[list[bytes]]:
    words = words_of(pa.array(texts, pa.string()), SEPARATORS, fold_case=True)
    data = words.data.tobytes()
    return [
        [data[words.start[i] : words.end[i]].lower() for i in range(a, b)] for a, b in zip(words.first, words.first[1:])
    ]


def _merged(spans: list[tuple[int, int, int, int]]) -> list[dict[str, int]]:
    out: list[list[int]] = []
    for first, end, start, stop in sorted(spans):
        if out and first <= out[-1][1]:
            if end > out[-1][1]:
                out[-1][1], out[-1][3] = end, stop
        else:
            out.append([first, end, start, stop])
    return [dict(zip(("first_word", "end_word", "start", "end"), x)) for x in out]


def _scan(items: list[Row], window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_words = _item_words([x.text for x in items])
        automaton = ItemAutomaton([(x.id, w) for x, w in zip(items, item_words)], window)
        shortest = min(automaton.window_lengths, default=0)
        known = words_of(pa.array([b" ".join(w).decode() for w in item_words], pa.string()), b" ").hashes
        known = np.unique(known)
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"], SEPARATORS, fold_case=True)
                spans, ids = part["spans"].to_pylist(), part["items"].to_pylist()
                passages, n_words = part["passages"].to_pylist(), words.counts()
                if len(known) and len(words.hashes):
                    near = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                    in_item = np.zeros(len(near) + 2, bool)
                    in_item[1:-1] = known[near] == words.hashes
                    cut = np.zeros(len(near) + 1, bool)
                    cut[words.first] = True
                    starts = np.flatnonzero(in_item[1:] & (~in_item[:-1] | cut))
                    ends = np.flatnonzero(in_item[:-1] & (~in_item[1:] | cut))
                    # A word of no item ends every match, so only runs of item words need streaming.
                    long = ends - starts >= shortest
                    owners = np.searchsorted(words.first, starts[long], side="right") - 1
                    for doc, a, b in zip(owners.tolist(), starts[long].tolist(), ends[long].tolist()):
                        run = [bytes(words.data[s:e]).lower() for s, e in zip(words.start[a:b], words.end[a:b])]
                        base, zero = int(words.first[doc]), int(words.offsets[doc])
                        found, telling = [], []
                        for end, size, who in automaton.windows_in(run):
                            i, j = a + end - size, a + end
                            found.append((i - base, j - base, int(words.start[i]) - zero, int(words.end[j - 1]) - zero))
                            if size >= min(window, SHORT_ITEM_SHARE * n_words[doc]):
                                telling.append(found[-1])
                            ids[doc] = list(set(ids[doc]) | who)
                        if found:
                            spans[doc] = _merged([*[tuple(x.values()) for x in spans[doc]], *found])
                        if telling:
                            passages[doc] = _merged([*[tuple(x.values()) for x in passages[doc]], *telling])
                ids = [sorted(x for x in i if x is not None) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["text"], pa.array(n_words.astype(np.int64)),
                     pa.array(spans, pa.list_(SPAN)), pa.array(passages, pa.list_(SPAN)), pa.array(ids, pa.list_(pa.string()))],
                    ["row", "text", "n_words", "spans", "passages", "items"],
                )

    return scan


def benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text_column: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(row, text, n_words, spans, passages, items) per document.

    ``row`` holds all columns of ``docs``; ``spans`` are the hit stretches in
    words and in UTF-8 bytes; ``passages`` are those that tell of a copied
    item: a whole window, or a shorter item that is nearly the whole document.
    ``items`` are the ids, as text, of the items with a window in the document.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    found = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_SPANS).alias("spans"),
        F.array().cast(_SPANS).alias("passages"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        if block:
            found = checkpointed(found)
        found = found.mapInArrow(_scan(part, window), schema)
    return found


def remove_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, max_share: float = 0.5, text_column: str = "text", **names: str
) -> DataFrame:
    """``docs`` without copied passages; a document with more than ``max_share`` of its words in them goes as a whole.

    An item of a few words, such as "true or false", is everyday language
    within a longer text and stays there. The text around a removed passage stays
    as it is; other columns are unchanged.
    """
    found = benchmark_matches(docs, items, window, text_column, **names)
    hit = F.aggregate("passages", F.lit(0), lambda n, s: n + s["end_word"] - s["first_word"])
    raw = F.encode("text", "utf-8")
    # Pieces between the passages: from each end (or 0) to the next start (or the end of the text).
    ends = F.concat(F.array(F.lit(0)), F.transform("passages", lambda s: s["end"]))
    starts = F.concat(F.transform("passages", lambda s: s["start"]), F.array(F.octet_length("text")))
    kept = F.zip_with(ends, starts, lambda a, b: F.decode(F.substring(raw, a + 1, b - a), "utf-8"))
    text = F.when(F.size("passages") > 0, F.array_join(kept, "")).otherwise(F.col("text"))
    clean = found.where(hit <= max_share * F.col("n_words")).withColumn("clean", text)
    return clean.select(*[F.col("clean").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
