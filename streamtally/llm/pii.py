"""Personal data in text, and terms that would give it away.

Four kinds of data are found by their form: e-mail addresses, IPv4 addresses,
payment card numbers (Luhn check) and international phone numbers. Masking
them is not enough when a rare word nearby, a name for instance, points to
the same person. The corpus tells how strongly a term reveals such a value:
the pointwise mutual information of the two, relative to the information in
the value itself. That ratio is 1 if every document with the term has the
value and 0 if the two are independent. Terms beyond a threshold are spans of
kind ``term`` wherever they occur.

Only terms that accompany a value in several different texts count, so copies
of one document prove nothing. A null text counts as empty and has no spans; equal
rows are counted and marked each.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.wordhash import Words, slices, words_of
from streamtally.sources.sinks import checkpointed

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of a value whose company is counted.
NEAR_WORDS = 5
#: Different texts in which a term must accompany a value.
MIN_TEXTS = 5
#: Share of a value's information that a term may give away.
MAX_DISCLOSURE = 0.9
#: Terms sent to the tasks at a time.
BLOCK_TERMS = 200_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[A-Za-z\x80-\U0010ffff]{4,}")
_TERM_SEPARATORS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield "email", start, done
        at = text.find("@", done)


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def find_values(text: str) -> list[Span]:
    """All values found by form, as code-point spans in order of start, then kind."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _company(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(value, term, digest, documents): which terms stand near which value.

    A null term stands for the value itself. ``documents`` adds up to all
    documents with both. No more than ``least`` digests of their texts are
    named per batch, enough to tell whether there are that many.
    """

    def company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str | None], dict[int, int]] = {}
            for text, digest in zip(batch["text"].to_pylist(), batch["digest"].to_pylist()):
                own: set[tuple[str, str | None]] = set()
                for kind, start, end in find_values(text or ""):
                    value = f"{kind}:{text[start:end].lower()}"
                    near = words_around(text, start, end, NEAR_WORDS)
                    terms = [t.encode().lower().decode() for w in near for t in _TERM.findall(w) if t.isalpha()]
                    own.update((value, term) for term in (None, *terms))
                for pair in own:
                    digests = found.setdefault(pair, {})
                    named = digest if digest in digests or len(digests) < least else next(iter(digests))
                    digests[named] = digests.get(named, 0) + 1
            rows = [(*pair, digest, n) for pair, digests in found.items() for digest, n in digests.items()]
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["value", "term", "digest", "documents"])

    return company


def words_around(text: str, start: int, end: int, count: int) -> list[str]:
    """The ``count`` whole words before ``start`` and the ``count`` after ``end``, however much white space lies between."""

    def nearest(piece: Callable[[int], str], room: int, pick: slice) -> list[str]:
        # The outermost word of a piece may be cut, so one more is needed unless the text ends there.
        size = 40 * count
        while len(words := piece(size).split()) <= count and size < room:
            size *= 4
        return words[pick]

    before = nearest(lambda size: text[max(0, start - size) : start], start, slice(-count, None))
    return before + nearest(lambda size: text[end : end + size], len(text) - end, slice(count))


def _hashes(terms: list[str]) -> np.ndarray:
    return words_of(pa.array(terms, pa.string()), _TERM_SEPARATORS, fold_case=True).hashes


def _frequencies(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of documents with each of ``terms``, one row per task and term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _hashes(terms)
        order = np.argsort(hashes)
        known, total = hashes[order], np.zeros(len(terms), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                owner, at = _occurrences(words_of(part["text"], _TERM_SEPARATORS, fold_case=True), known)[1:]
                seen = np.unique(owner * len(known) + at)
                total += np.bincount(seen % len(known), minlength=len(known))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([terms[order[i]] for i in there], pa.string()), pa.array(total[there])], ["term", "n"])

    return count


def _occurrences(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word numbers, texts, positions in ``known``) of the words whose hash is known."""
    near = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    at = np.flatnonzero(known[near] == words.hashes)
    return at, np.searchsorted(words.first, at, side="right") - 1, near[at]


def revealing_terms(docs: DataFrame, text_column: str = "text", max_disclosure: float = MAX_DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """(term, disclosure): terms that give away more than ``max_disclosure`` of some value, counted over all of ``docs``."""
    texts = docs.select(F.col(text_column).alias("text"))
    company = texts.withColumn("digest", F.xxhash64("text")).mapInArrow(_company(min_texts), "value string, term string, digest long, documents long")
    pairs = company.groupBy("value", "term", "digest").agg(F.sum("documents").alias("n"))
    pairs = checkpointed(
        pairs.groupBy("value", "term").agg(F.sum("n").alias("together"), F.count("*").alias("different"))
        .where(F.col("different") >= min_texts)
    )
    candidates = checkpointed(pairs.where("term is not null").select("term").distinct())
    blocks = 1 + candidates.count() // BLOCK_TERMS
    frequency = docs.sparkSession.createDataFrame([], "term string, n long")
    for block in range(blocks):
        terms = [x.term for x in candidates.where(F.pmod(F.hash("term"), F.lit(blocks)) == block).collect()]
        if terms:
            frequency = frequency.unionByName(texts.mapInArrow(_frequencies(terms), "term string, n long"))
    frequency = frequency.groupBy("term").agg(F.sum("n").alias("with_term"))
    values = pairs.where("term is null").select("value", F.col("together").alias("with_value"))
    total = F.lit(float(max(docs.count(), 2)))
    given = F.least(F.lit(1.0), F.col("together") / F.col("with_term"))
    disclosure = 1 - F.log(given) / F.log(F.least(F.col("with_value") / total, F.lit(0.999)))
    return (
        pairs.where("term is not null").join(values, "value").join(frequency, "term")
        .groupBy("term").agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") > max_disclosure)
    )


def _mark(terms: list[str], first: bool, masked: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.sort(_hashes(terms))
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part["text"].to_pylist()
                spans = [find_values(x or "") for x in texts] if first else [[tuple(s.values()) for s in x] for x in part["spans"].to_pylist()]
                if len(known):
                    words = words_of(part["text"], _TERM_SEPARATORS, fold_case=True)
                    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                    at, owner, _ = _occurrences(words, known)
                    base = points[words.offsets[owner]]
                    for doc, a, b in zip(owner.tolist(), (points[words.start[at]] - base).tolist(), (points[words.end[at]] - base).tolist()):
                        if not any(s < b and a < e for _, s, e in spans[doc]):
                            spans[doc].append(("term", a, b))
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in sorted(x, key=lambda s: (s[1], KINDS.index(s[0])))] for x in spans]
                out = pa.array([x and mask(x, s) for x, s in zip(texts, spans)], pa.string()) if masked else part["text"]
                yield pa.RecordBatch.from_arrays([part["row"], out, pa.array(spans, pa.list_(SPAN))], ["row", "text", "spans"])

    return mark


def find_personal_data(
    docs: DataFrame, text_column: str = "text", keep: list[str] | None = None, masked: bool = False, **limits: float
) -> DataFrame:
    """(row, text, spans) per document; ``row`` holds the columns ``keep`` (all by default).

    ``spans`` are code-point spans with their kind, in order. Revealing terms
    never overlap values found by form. With ``masked``, ``text`` has them
    replaced by their kind in brackets.
    """
    terms = checkpointed(revealing_terms(docs, text_column, **limits).select("term"))
    blocks = 1 + terms.count() // BLOCK_TERMS
    found = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"), docs[text_column].alias("text"), F.array().cast(_SPANS).alias("spans")
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    for block in range(blocks):
        part = [x.term for x in terms.where(F.pmod(F.hash("term"), F.lit(blocks)) == block).collect()]
        found = (checkpointed(found) if block else found).mapInArrow(_mark(part, not block, masked and block == blocks - 1), schema)
    return found


def mask(text: str, spans: list[dict]) -> str:
    """``text`` with every span replaced by its kind; overlapping spans become one, named by the first."""
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += text[done : span["start"]], f"[{span['kind'].upper()}]"
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def redact_personal_data(docs: DataFrame, text_column: str = "text", **limits: float) -> DataFrame:
    """``docs`` with every value and revealing term replaced by its kind in brackets; other columns unchanged."""
    rest = [c for c in docs.columns if c != text_column]
    found = find_personal_data(docs, text_column, keep=rest or None, masked=True, **limits)
    return found.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
