"""Removal of passages that an earlier document already contains.

Every run of ``window`` consecutive words of a document is looked up in an
index of the whole corpus that names its first occurrence, the one in the
document with the smallest id. Runs found in an earlier document are joined
greedily into factors: the longest stretches that continue at the same place
of the same earlier document. Each window start is looked up on its own, so a
repeated run that lies across the border of two factors counts as well. Words
covered by a factor are removed; what counts is the input, not what is left.

The index is split by window hash. A task that reads documents settles
repeats among them itself and sends on only the first occurrence of each
window, packed into blocks, so a passage that half the corpus shares costs one
entry per task and no part grows with it.

Rows: null text counts as empty. A row without an id is neither searched nor
changed. Ids identify documents; repeated rows of one id don't remove each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamtally.llm.wordhash import slices, words_of

WINDOW_WORDS = 13
#: Text whose windows one part of the index holds.
PART_BYTES = 8 * 1024 * 1024
#: Windows that a task packs together, so that blocks don't shrink to a few entries when parts are many.
GROUP_WINDOWS = 1 << 17

_CODEC = "zstd"
_PRIME, _FACTOR = 2**31 - 1, 1103515245  # spread ids over buckets without overflow
FACTOR = pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("source_id", pa.int64()), ("source_word", pa.int32())])


def _small(values: np.ndarray) -> bytes:
    """Integers that change little from one to the next, compressed: byte planes of their differences."""
    steps = np.diff(values, prepend=np.int64(0)).astype("<i8")
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.copy().tobytes(), _CODEC, asbytes=True)


def _unsmall(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, _CODEC, asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel())


def _block(names: list[str], to: int, bucket: int, hashes: np.ndarray | None, *columns: np.ndarray) -> dict:
    low = b"" if hashes is None else hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].copy().tobytes()
    return dict(zip(names, (to, bucket, len(columns[0]), low, [_small(c) for c in columns])))


_BLOCK = ["part", "bucket", "n", "hashes", "columns"]
_BLOCK_TYPE = "part int, bucket int, n int, hashes binary, columns array<binary>"
_BLOCK_ARROW = pa.schema(
    [("part", pa.int32()), ("bucket", pa.int32()), ("n", pa.int32()), ("hashes", pa.binary()), ("columns", pa.list_(pa.binary()))]
)


def _split(keys: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    cuts = np.searchsorted(keys[order], np.arange(n + 1))
    for key in np.flatnonzero(np.diff(cuts)).tolist():
        yield key, order[cuts[key] : cuts[key + 1]]


def _buckets(ids: np.ndarray, n: int) -> np.ndarray:
    """The bucket of each document; ``_bucket_column`` states the same rule for Spark."""
    return ids % _PRIME * _FACTOR % _PRIME % n


def _bucket_column(ids: Column, n: int) -> Column:
    return F.pmod(F.pmod(ids, F.lit(_PRIME)) * _FACTOR, F.lit(_PRIME)) % n


def _found(ids: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray, n: int, part: int) -> Iterator[dict]:
    """Blocks of repeated windows for the buckets of their documents."""
    for bucket, rows in _split(_buckets(ids, n), n):
        rows = rows[np.lexsort((at[rows], ids[rows]))]
        yield _block(_BLOCK, part, bucket, None, ids[rows], at[rows], source[rows], source_at[rows] - at[rows])


def _first_in(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the smallest id with the same hash and the first position there."""
    order = np.argsort(hashes)
    found = hashes[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = found[1:] != found[:-1]
    out_ids, out_at = ids.copy(), at.copy()
    # Most windows occur once and are their own first occurrence.
    shared = np.flatnonzero(~(new[:-1] & new[1:]))
    if len(shared):
        order, new = order[shared], new[shared]
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        first = np.minimum.reduceat(ids[order], starts)[group]
        place = np.minimum.reduceat(np.where(ids[order] == first, at[order], np.iinfo(np.int64).max), starts)[group]
        out_ids[order], out_at[order] = first, place
    return out_ids, out_at


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(hashes, ids, positions, first ids, first positions) of all windows, in groups of about ``GROUP_WINDOWS``."""
    group, n = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part["text"])
            at, hashes = words.runs(window)
            if not len(at):
                continue
            owner = np.searchsorted(words.first, at, side="right") - 1
            ids, at = part["doc_id"].to_numpy()[owner], at - words.first[owner]
            group.append((hashes, ids, at, *_first_in(hashes, ids, at)))
            n += len(at)
            if n >= GROUP_WINDOWS:
                yield tuple(map(np.concatenate, zip(*group)))
                group, n = [], 0
    if group:
        yield tuple(map(np.concatenate, zip(*group)))


def _index(window: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids, at, first, place in _windows(batches, window):
            repeated = first < ids
            blocks = list(_found(ids[repeated], at[repeated], first[repeated], place[repeated], parts, int(ids[0] % parts)))
            hashes, ids, at = hashes[~repeated], ids[~repeated], at[~repeated]
            for to, rows in _split(((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), parts):
                blocks.append(_block(_BLOCK, to, -1, hashes[rows], ids[rows], at[rows]))
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW)

    return index


def _look_up(parts: int) -> Callable[[pa.Table], pa.Table]:
    def look_up(table: pa.Table) -> pa.Table:
        passed_on, hashes, ids, at = [], [], [], []
        for block in table.to_pylist():
            if block["bucket"] >= 0:
                passed_on.append(block)
                continue
            low = np.zeros((block["n"], 8), np.uint8)
            low[:, :7] = np.frombuffer(block["hashes"], np.uint8).reshape(-1, 7)
            hashes.append(low.view("<u8").ravel())
            ids.append(_unsmall(block["columns"][0], block["n"]))
            at.append(_unsmall(block["columns"][1], block["n"]))
        if hashes:
            ids, at = np.concatenate(ids), np.concatenate(at)
            first, place = _first_in(np.concatenate(hashes), ids, at)
            repeated = first < ids
            passed_on.extend(_found(ids[repeated], at[repeated], first[repeated], place[repeated], parts, 0))
        return pa.Table.from_pylist(passed_on, _BLOCK_ARROW)

    return look_up


def _factors(at: np.ndarray, source: np.ndarray, shift: np.ndarray, window: int) -> list[dict[str, int]]:
    """Repeated windows of one document, joined while they continue in the same source."""
    if not len(at):
        return []
    order = np.argsort(at)
    at, source, shift = at[order], source[order], shift[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(source) != 0) | (np.diff(shift) != 0)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(at)) - 1
    return [
        {"first_word": a, "words": b - a + window, "source_id": s, "source_word": a + d}
        for a, b, s, d in zip(at[starts].tolist(), at[ends].tolist(), source[starts].tolist(), shift[starts].tolist())
    ]


def _clean(window: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def clean(docs: pa.Table, blocks: pa.Table) -> pa.Table:
        found = [[_unsmall(c, b["n"]) for c in b["columns"]] for b in blocks.to_pylist()]
        ids, at, source, shift = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
        order = np.argsort(ids, kind="stable")
        ids, at, source, shift = ids[order], at[order], source[order], shift[order]
        out = []
        for batch in docs.to_batches():
            for part in slices(batch, "text"):
                words = words_of(part["text"])
                data = words.data.tobytes()
                counts, removed, factors, texts = words.counts(), [], [], []
                doc_ids = part["doc_id"].fill_null(0).to_numpy()
                starts = np.searchsorted(ids, doc_ids)
                ends = np.where(part["doc_id"].is_valid(), np.searchsorted(ids, doc_ids, side="right"), starts)
                for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
                    own = data[words.offsets[i] : words.offsets[i + 1]].split()
                    factors.append(_factors(at[a:b], source[a:b], shift[a:b], window))
                    if factors[-1]:
                        kept = np.ones(len(own), bool)
                        for x in factors[-1]:
                            kept[x["first_word"] : x["first_word"] + x["words"]] = False
                        removed.append(len(own) - int(kept.sum()))
                        own = compress(own, kept.tolist())
                    else:
                        removed.append(0)
                    texts.append(b" ".join(own))
                out.append(
                    pa.RecordBatch.from_arrays(
                        [part["row"], pa.array(counts.astype(np.int64)), pa.array(removed, pa.int64()),
                         pa.array(factors, pa.list_(FACTOR)), pa.array(texts, pa.string())],
                        ["row", "n_words", "n_removed", "factors", "kept_text"],
                    )
                )
        return pa.Table.from_batches(out) if out else pa.Table.from_batches([], schema)

    return clean


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text",
    part_bytes: int = PART_BYTES, keep: list[str] | None = None,
) -> DataFrame:
    """(row, n_words, n_removed, factors, kept_text) per document.

    ``row`` holds the columns ``keep`` (all by default), ``factors`` the
    repeated stretches with the earlier document and word they repeat, and
    ``kept_text`` the remaining words joined by single spaces.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"),
        docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"),
    )
    parts = int(1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)
    found = (
        rows.where("doc_id is not null").select("doc_id", "text")
        .mapInArrow(_index(window, parts), _BLOCK_TYPE)
        .groupBy("part").applyInArrow(_look_up(parts), _BLOCK_TYPE)
    )
    bucket = _bucket_column(F.col("doc_id"), parts)
    spread = rows.withColumn("bucket", F.coalesce(bucket, F.pmod(F.xxhash64("text"), F.lit(parts))).cast("int"))
    schema = T.StructType(
        [rows.schema["row"]]
        + [T.StructField(n, T.LongType()) for n in ("n_words", "n_removed")]
        + [T.StructField("factors", T.ArrayType(T.StructType(
            [T.StructField("first_word", T.IntegerType()), T.StructField("words", T.IntegerType()),
             T.StructField("source_id", T.LongType()), T.StructField("source_word", T.IntegerType())])))]
        + [T.StructField("kept_text", T.StringType())]
    )
    return spread.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(_clean(window, to_arrow_schema(schema)), schema)
