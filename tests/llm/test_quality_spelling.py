"""Quality counts and spelling variants against plain versions, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from streamtally.llm import quality, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
    )


def test_quality_counts_equal_a_plain_version(spark, docs, no_docs):
    rng = random.Random(3)
    odd = ["", " ", "\n\n", "a\na\n a\na ", "é|ü\x0bñ # x", "a b c a b c a", "x\x00y x\x85y z", "日本 日本 日本 日本", "a b\r\nc\na b\r\n"]
    odd += ["".join(rng.choices(["a", "b ", "\n", "é", " |", "c d e ", "\t"], k=rng.randrange(120))) for _ in range(200)]
    rows = [(1000 + i, text, "xx", None, None) for i, text in enumerate(odd)]
    every = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    found = quality.judge_quality(every, docs.select("doc_id"))
    want = sorted((r.doc_id is None, r.doc_id, *_counts(r.text or "")) for r in every.collect() if r.doc_id is not None)
    got = found.where("doc_id is not null").collect()
    assert sorted((False, r.doc_id, *[r[c] for c in quality.COUNTS]) for r in got) == want
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert found.count() == every.count() and quality.judge_quality(no_docs, no_docs.select("doc_id")).count() == 0


def test_junk_goes_and_clean_text_stays(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    trusted = quality.trusted_documents(labels.where("doc_id % 2 = 0"))
    judged = quality.judge_quality(docs, trusted).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert len(judged) > 100 and all(r.kept == bool(r.quality) for r in judged)


def test_without_trusted_text_only_the_counts_decide(spark, docs):
    judged = quality.judge_quality(docs, docs.select("doc_id").limit(0)).collect()
    assert all(r.kept != r.base_failed and r.score == 0 for r in judged)


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijklmnopqrstuvwxyzéß"])
def test_near_words_equal_all_comparisons(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randrange(5, 10))) for _ in range(150)}
    for word in list(words):
        at = rng.randrange(len(word))
        words |= {word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :], word[:at] + word[at + 1 :]}
    counts = {w: rng.choice([3, 3, 4, 8, 9, 40, 200]) for w in words if len(w) >= 5}
    found = {tuple(r) for r in spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == {(a, counts[a], b, counts[b]) for a in counts for b in counts if _near(a, b)}

    near = {a: [b for b in counts if _near(a, b)] for a in counts}
    best = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if counts[b] >= 2 * counts[a]}
    for r in spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect():
        root = r.word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n_near, r.form_n) == (form.get(r.word), root, len(near[r.word]), counts.get(form.get(r.word)))


def test_words_of_odd_and_long_texts(spark, no_docs):
    # A text longer than one piece, with words right at the cut.
    long = "Straße ÉTÉ " * 200_000
    rows = [(1, long), (2, None), (3, "12 _ \x00"), (4, "a×b÷C"), (None, "Word word")]
    found = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.word, r.n) for r in found} == {
        (1, "straße", 200_000), (1, "ÉtÉ", 200_000), (4, "a×b÷c", 1), (None, "word", 2)
    }
    nothing = spelling.frequent_words(spelling.document_words(no_docs))
    assert nothing.count() == 0 and spelling.spelling_forms(nothing).count() == 0
