"""Near-duplicate classes and repeated passages against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from streamtally.llm import components, near_dedup, passages
from streamtally.llm.components import connected_components
from streamtally.llm.near_dedup import drop_near_duplicates, near_duplicate_components, spanning_links
from streamtally.llm.passages import remove_repeated_passages
from streamtally.llm.stored import stored


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(10, 16)] + [(100, i) for i in range(101, 120)] + [(7, 7), (5, 3), (3, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 17)} | {i: 100 for i in range(100, 120)} | {7: 7, 5: 3, 3: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chains_take_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df: written.append(df) or stored(df))
    chain = spark.range(1, 300).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain)
    assert (found.count(), found.where("component = 1").count()) == (300, 300)
    assert len(written) < 20


def test_spanning_links_connect_like_all_pairs():
    rng = np.random.default_rng(3)
    base = np.arange(60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(60) > 0.1], rng.integers(100, 200, 3).astype(np.uint64)])) for _ in range(60)]
    sets.append(np.zeros(0, np.uint64))

    def classes(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    def similar(a, b):
        shared = len(np.intersect1d(a, b))
        return shared and 100 * shared >= 80 * (len(a) + len(b) - shared)

    pairs = [(i, j) for i in range(60) for j in range(i) if similar(sets[i], sets[j])]
    assert 1 < len(classes(pairs)) < len(sets)
    assert classes(spanning_links(sets[:60], 80)) | {frozenset([60])} == classes(pairs)


def test_near_duplicates_of_odd_rows(docs, no_docs):
    rows = near_duplicate_components(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert {i for i, r in by_id.items() if r.component_id == 20} == {20, 21, 22}
    assert all(r.component_id == i and r.kept for i, r in by_id.items() if i not in (21, 22))
    assert by_id[40].n_shingles == by_id[41].n_shingles == by_id[42].n_shingles == 0 and by_id[43].n_shingles == 1
    copy, empty = sorted((r for r in rows if r.doc_id is None), key=lambda r: -r.n_shingles)
    assert (copy.component_id, copy.kept) == (20, False) and (empty.component_id, empty.kept) == (None, True)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == [*range(12), 20, 30, 40, 41, 42, 43, 50]
    assert drop_near_duplicates(no_docs).count() == near_duplicate_components(no_docs).count() == 0


@pytest.mark.parametrize("size", [4, 512])
def test_large_groups_are_compared_in_blocks(spark, prose, size):
    words = prose(9, 200).split()
    # A chain of made-up texts: neighbours are alike, the ends are not.
    chain = [(i, " ".join(words[3 * i : 3 * i + 100])) for i in range(8)]
    found = near_duplicate_components(spark.createDataFrame(chain, "doc_id long, text string"), percent=90, block_documents=size)
    assert {r.component_id for r in found.collect()} == {0}


def _expected(rows, window):
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        words = text.split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, text in rows:
        words = text.split()
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < doc_id for j in range(i, i + window)}
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("part_bytes", [2_000, 8_000_000])
def test_repeated_passages_equal_brute_force(docs, no_docs, part_bytes):
    found = remove_repeated_passages(docs, part_bytes=part_bytes).collect()
    assert len(found) == docs.count()
    want = _expected([(r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None], 13)
    for r in found:
        if r.row.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_words, r.n_removed, r.kept_text) == want[r.row.doc_id]
            assert all(f.source_id < r.row.doc_id and f.words >= 13 for f in r.factors)
    assert remove_repeated_passages(no_docs).count() == 0


def test_windows_of_many_texts_share_a_block():
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(10**5, 10**6, 1000))) for _ in range(120)]
    batch = pa.record_batch({"doc_id": pa.array(range(120), pa.int64()), "text": texts})
    blocks = pa.Table.from_batches(passages._index(13, 50)(iter([batch])))
    assert sum(blocks["n"].to_pylist()) == 120 * 988
    assert blocks.num_rows == 50


def test_first_places_of_windows():
    hashes = np.array([7, 5, 7, 9, 7, 5], np.uint64)
    ids, at = np.array([3, 1, 2, 4, 2, 1]), np.array([0, 6, 5, 1, 4, 2])
    first, place = passages._first_in(hashes, ids, at)
    assert (first.tolist(), place.tolist()) == ([2, 1, 2, 4, 2, 1], [4, 2, 4, 1, 4, 2])


def test_different_texts_under_one_id_both_stay(spark, prose):
    rows = [(1, prose(1, 60)), (1, prose(2, 60)), (1, prose(2, 60)), (2, prose(1, 60))]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(left.collect()) == sorted(map(tuple, {rows[0], rows[1]}))


def _boilerplate(prose, count, copies):
    """Made-up texts that share three fifths of their words; every ``copies``-th is followed by a near copy."""
    shared, rows = prose(1, 120), []
    for i in range(count):
        own = prose(1000 + i, 80).split()
        rows.append((len(rows), f"{shared} {' '.join(own)}"))
        if copies and i % copies == 0:
            rows.append((len(rows), f"{shared} {' '.join(own[:-3])}"))
    return rows


def test_shared_boilerplate_costs_no_comparisons_of_all_with_all(spark, prose, monkeypatch):
    compared = []
    links_within = near_dedup._links_within
    monkeypatch.setattr(near_dedup, "_links_within", lambda tasks, *rest: compared.append(tasks.count()) or links_within(tasks, *rest))
    sent = {}
    for count in (150, 300):
        rows = spark.createDataFrame(_boilerplate(prose, count, 10), "doc_id long, text string")
        near_duplicate_components(rows, percent=85, block_documents=16).count()
        sent[count] = sum(compared)
        compared.clear()
    assert sent[150] >= 30
    assert sent[300] <= 2.5 * sent[150]


@pytest.mark.parametrize("percent", [80, 85])
def test_components_in_boilerplate_equal_brute_force(spark, prose, percent):
    rows = _boilerplate(prose, 60, 3)
    sets = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, w in ((i, t.lower().split()) for i, t in rows)}
    label = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    assert len(set(label.values())) < len(label)
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent, block_documents=8)
    assert {r.doc_id: r.component_id for r in found.collect()} == label
