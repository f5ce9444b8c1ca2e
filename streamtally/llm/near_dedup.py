"""Near-duplicate documents by shared word shingles.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles (A-Z lower-cased, words split at white space) reaches a
threshold; linked documents form components. The search runs in steps whose
data stays proportional to the input:

1. one pass hashes each document into its number of shingles, a digest of its
   set and the keys of its MinHash bands; equal sets are one class from here on;
2. inside each band bucket every class is tied to the smallest one only (a
   star), never to all others, and the stars' components are the candidate groups;
3. a group too large for one task, such as documents around one boilerplate,
   is parted by rare shingles: two sets as alike as the threshold share one of
   the rarest shingles of each, so only sets with a common one stay together;
4. the texts of a group are compared by their full sets. A group that is still too
   large is cut into blocks: all blocks meet a first block, and then only
   what has not joined the group's largest component meets every block.

Step 4 tests every pair of a group that is not already connected, and step 3
parts none that is alike, so a star centre unlike its neighbours loses no link
between them.

Rows: a null or wordless text has an empty set and is linked with nothing.
Rows without an id take part too, ranked after all ids, and have a null
component if no document with an id is linked. Repeated rows are one document
here and keep one result row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components
from streamtally.llm.minhash import band_keys, signatures
from streamtally.llm.stored import stored
from streamtally.llm.wordhash import mix, slices, words_of

SHINGLE_WORDS = 5
BANDS = 25
BAND_ROWS = 5
#: Most documents, and about how many shingles, that one block holds.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 20
#: Counters that tell rare shingles from common ones; shingles may share one.
COUNTERS = 1 << 20
#: Bytes of text hashed at a time.
SLICE_BYTES = 1 << 18

#: Stand-in ids of rows without one start here, above all real ids.
_NO_ID = 2**62

_SKETCH = "node long, has_id boolean, n_shingles long, digest_a long, digest_b long, bands array<long>"


def _node(id_column: str, text_column: str):
    stand_in = F.lit(_NO_ID) + F.pmod(F.xxhash64(text_column), F.lit(2**61))
    return F.coalesce(F.col(id_column).cast("long"), stand_in)


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            owner, hashes = _distinct(*words_of(part["text"], fold_case=True).shingles(SHINGLE_WORDS))
            rows = part.num_rows
            sums = []
            for salt in (1, 2):
                total = np.zeros(rows, np.uint64)
                np.add.at(total, owner, mix(hashes + np.uint64(salt)))
                sums.append(pa.array(total.view(np.int64)))
            keys = band_keys(signatures(hashes, owner, rows, BANDS * BAND_ROWS), BAND_ROWS)
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (rows + 1) * BANDS, BANDS, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))
            )
            sizes = pa.array(np.bincount(owner, minlength=rows).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part["node"], part["has_id"], sizes, *sums, bands],
                ["node", "has_id", "n_shingles", "digest_a", "digest_b", "bands"],
            )


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            hashes = _distinct(*words_of(part["text"], fold_case=True).shingles(SHINGLE_WORDS))[1]
            np.add.at(total, _counter(hashes), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """Of each set as many of its rarest shingles as any set alike must share one of."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                owner, hashes = _distinct(*words_of(part["text"], fold_case=True).shingles(SHINGLE_WORDS))
                order = np.lexsort((hashes, counts[_counter(hashes)], owner))
                owner, hashes = owner[order], hashes[order]
                size = np.bincount(owner, minlength=part.num_rows)
                place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
                # Sets alike share at least percent of either, so they can't differ in all of the others and one more.
                telling = place <= (size - -(-percent * size // 100))[owner]
                at = pa.array(owner[telling])
                yield pa.RecordBatch.from_arrays(
                    [part["group"].take(at), part["node"].take(at), pa.array(hashes[telling].view(np.int64))], ["group", "node", "shingle"]
                )

    return rarest


def _parted(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the groups that rare shingles leave of ``members`` (group, node); sets alone are left out."""
    texts = stored(members.join(texts, "node").select("group", "node", "text"))
    counted = texts.select("text").mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    rare = stored(texts.mapInArrow(_rarest(counts, percent), "group long, node long, shingle long"))
    centres = rare.groupBy("group", "shingle").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre != last")
    stars = rare.join(centres.drop("last"), ["group", "shingle"]).where("node != centre")
    return connected_components(stars.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct())


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the components of the sets' similarity graph, at most one per set.

    Each set is compared once with all sets not reached yet, by counting its
    elements among theirs.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(element, np.cumsum(size)[:-1])
    marked = np.zeros(element.max(initial=-1) + 1, bool)
    open_ = np.ones(len(sets), bool)
    held = len(sets)
    links = []
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed] = False
        reached = [seed]
        while reached and open_.any():
            at = reached.pop()
            if open_.sum() < held // 2:
                held = int(open_.sum())
                keep = open_[owner]
                owner, element = owner[keep], element[keep]
            marked[own[at]] = True
            common = np.bincount(owner[marked[element]], minlength=len(sets))
            marked[own[at]] = False
            near = np.flatnonzero(open_ & (100 * common >= percent * (size + size[at] - common)))
            open_[near] = False
            reached.extend(near.tolist())
            links.extend((at, other) for other in near.tolist())
    return links


def _compare(percent: int):
    def links(table: pa.Table) -> pa.Table:
        sets: list[np.ndarray] = []
        for batch in table.to_batches():
            for part in slices(batch, "text", SLICE_BYTES):
                owner, hashes = _distinct(*words_of(part["text"], fold_case=True).shingles(SHINGLE_WORDS))
                sets += np.split(hashes, np.searchsorted(owner, np.arange(1, part.num_rows)))
        nodes = table["node"].to_numpy()
        pairs = np.array(spanning_links(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    return links


def _links_within(tasks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of each (group, left, right) task of ``tasks``."""
    return (
        tasks.join(texts, "node")
        .groupBy("group", "left", "right")
        .applyInArrow(_compare(percent), "a long, b long")
    )


def near_duplicate_components(
    docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """(node, doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents are linked when ``100 * shared shingles >= percent * all
    shingles`` of the two. ``component_id`` is the smallest id reachable by
    links and ``kept`` marks the document that carries it.
    """
    rows = docs.select(
        _node(id_column, text_column).alias("node"),
        F.col(id_column).isNotNull().alias("has_id"),
        F.col(text_column).alias("text"),
    )
    texts = rows.select("node", "text")
    sketches = stored(rows.mapInArrow(_sketch, _SKETCH))
    classes = stored(
        sketches.where("n_shingles > 0")
        .groupBy("digest_a", "digest_b")
        .agg(F.min("node").alias("class"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    )

    keys = classes.select("class", F.explode("bands").alias("key"))
    centres = keys.groupBy("key").agg(F.min("class").alias("centre"), F.max("class").alias("last")).where("centre != last")
    stars = keys.join(centres.select("key", "centre"), "key").where("class != centre")
    groups = connected_components(stars.select(F.col("centre").alias("a"), F.col("class").alias("b")).distinct())

    blocks_of = F.ceil(F.greatest(F.count("*") / block_documents, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    shingles = classes.groupBy(F.col("class").alias("node")).agg(F.max("n").alias("n"))

    def in_blocks(groups: DataFrame) -> DataFrame:
        sized = groups.join(shingles, "node")
        blocks = sized.groupBy("component").agg(blocks_of.alias("blocks"))
        return stored(
            sized.join(blocks, "component").select(
                F.col("component").alias("group"), "node", "n", "blocks", F.pmod(F.hash("node"), "blocks").alias("block")
            )
        )

    members = in_blocks(groups)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        parted = in_blocks(_parted(large.select("group", "node"), texts, percent))
        members = stored(members.where("blocks = 1").unionByName(parted))
    # Only members of a group are compared: fetch their texts once for both comparisons.
    texts = stored(texts.join(members.select("node"), "node"))
    first_meets_all = members.select(
        "group", "node", F.lit(0).alias("left"),
        F.explode(
            F.when((F.col("block") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("blocks") - 1)))
            .otherwise(F.array("block"))
        ).alias("right"),
    )
    links = stored(_links_within(first_meets_all, texts, percent))
    components = connected_components(links)

    large = members.where("blocks > 1")
    if not large.isEmpty():
        placed = stored(
            large.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        )
        counted = placed.groupBy("group", "component").agg(F.count("*").alias("n"))
        hubs = counted.groupBy("group").agg(F.max_by("component", "n").alias("hub"))
        apart = placed.join(hubs, "group").where("component != hub")
        spread = apart.groupBy("group").agg(blocks_of.alias("parts"))
        left = apart.join(spread, "group").select(
            "group", "node", F.pmod(F.hash("node"), "parts").alias("left"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("right"),
        )
        right = large.join(spread, "group").select(
            "group", "node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("left"), F.col("block").alias("right")
        )
        tasks = left.unionByName(right).distinct()
        components = connected_components(links.unionByName(_links_within(tasks, texts, percent)))

    found = (
        sketches.join(classes.drop("bands", "n"), ["digest_a", "digest_b"], "left")
        .withColumn("class", F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("node")))
        .join(components.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    return found.select(
        "node",
        F.when(F.col("has_id"), F.col("node")).alias("doc_id"),
        "n_shingles",
        F.when(F.col("component") < _NO_ID, F.col("component")).alias("component_id"),
        (F.col("component") == F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component left, the one with the smallest id; columns unchanged.

    Repeated rows count as one; different texts under one id are different documents.
    """
    node = "_near_dedup_node"
    kept = near_duplicate_components(docs, percent, id_column, text_column).where("kept")
    return (
        docs.withColumn(node, _node(id_column, text_column))
        .join(kept.select(F.col("node").alias(node)).distinct(), node, "left_semi")
        .dropDuplicates([node, text_column])
        .drop(node)
    )
