"""Packing tokenised documents into fixed-length training sequences.

Each document becomes token ids plus an end marker and is cut into pieces of
at most one sequence. Pieces are dealt at random into groups of similar size,
and each group is packed on its own by first-fit decreasing: the longest piece
first, each into the first sequence with room. A tournament tree over the
sequences' free space finds that sequence in logarithmic time.

A null text counts as empty and gives the end marker alone. Repeated rows are
packed once each.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 4096
END_OF_DOCUMENT = 1

#: How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the split keeps together. The encoder's pattern search fails at about a million characters.
_LONG_SPACE = 100_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACES = re.compile(rf"(?<![{_SPACE}])[{_SPACE}]{{{_LONG_SPACE},}}(?![^{_SPACE}])")

_PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


@lru_cache(maxsize=2)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, with its added tokens.

    Such a file writes each byte as one printable character and numbers the
    tokens in order of merging, which is all the faster encoder needs.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids that the ``tokenizers`` library gives ``text``, where an added token in the text is one id."""
    encoding, parts, done = load_encoding(path), [], 0
    for run in _LONG_SPACES.finditer(text) if len(text) >= _LONG_SPACE else ():
        parts.append(encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        parts.append(load_encoding(path, r"\s+").encode_to_numpy(run[0]))
        done = run.end()
    parts.append(encoding.encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(parts)


def _tokenise(path: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(path, text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                held += len(ids)
                if held > 1 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

    return tokenise


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    columns = zip(*rows) if rows else [[]] * 5
    types = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; sequences are numbered from 0 in order of opening."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [size] * (2 * leaves)  # the root is 1; each node has the larger room of its two children
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, at = int(lengths[piece]), 1
        while at < leaves:
            at *= 2
            if room[at] < need:
                at += 1
        sequence[piece], offset[piece] = at - leaves, size - room[at]
        room[at] -= need
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return sequence, offset


def _pack(size: int) -> Callable[[pa.Table], pa.Table]:
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = first_fit_decreasing(table["length"].to_numpy(), size)
        sequence += table["group"].to_numpy() << 32
        return table.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
    id_column: str = "doc_id", text_column: str = "text", seed: int = 0,
) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids, sequence_id, offset) per piece.

    ``ids`` are little-endian unsigned 32-bit token ids; ``offset`` is where
    the piece begins in its sequence. ``tokenizer_path`` must exist on every
    executor.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # A document has a piece per sequence's worth of text, at some four bytes a token.
    pieces = F.count(F.lit(1)) + F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / (4 * size)
    groups = 1 + int(rows.agg(pieces).first()[0]) // group_pieces
    pieces = rows.mapInArrow(_tokenise(tokenizer_path, size), _PIECE)
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", F.crc32("ids")), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(_pack(size), _PIECE + ", sequence_id long, offset long")
