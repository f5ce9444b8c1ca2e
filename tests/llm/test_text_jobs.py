"""Language identification, packing, sharding, benchmark matches, personal data and fingerprints on small rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm import chat, fingerprint, pii
from streamtally.llm.decontaminate import benchmark_matches, remove_benchmark_text
from streamtally.llm.language_id import identify_language, keep_identified, language_profiles
from streamtally.llm.packing import first_fit_decreasing, load_encoding, pack_documents, token_ids
from streamtally.llm.sharding import shuffle_into_shards
from streamtally.llm.warc import read_archives, write_archives

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_held_out_language_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where("doc_id % 5 <> 0"))
    found = identify_language(docs.where("doc_id % 5 = 0"), profiles).collect()
    assert np.mean([r.lang_pred == r.row.lang for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_rows(docs, no_docs):
    found = identify_language(docs, language_profiles(docs)).collect()
    assert {r.lang_pred for r in found if not (r.row.text or "").strip()} == {"und"}
    left = keep_identified(docs)
    assert left.columns == docs.columns and left.where("text is null or trim(text) = ''").count() == 0
    assert keep_identified(no_docs).count() == 0


def test_unlabelled_texts_get_the_language_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 1, F.col("lang")))
    found = keep_identified(hidden).join(docs.withColumnRenamed("lang", "true_lang"), ["doc_id", "text"])
    right = found.agg(F.count("lang"), F.avg((F.col("lang") == F.col("true_lang")).cast("int")), F.count("*")).first()
    assert right[0] == right[2] and right[1] > 0.97


def test_clean_texts_of_a_large_alphabet_stay(spark, prose):
    # Made-up texts: 3,500 characters with Zipf-like frequencies, in words of a sentence's length.
    rng = random.Random(1)
    chars, weights = [chr(0x4E00 + i) for i in range(3500)], [1 / (i + 5) for i in range(3500)]
    texts = ["".join(rng.choices(chars, weights, k=rng.randrange(20, 150))) for _ in range(300)]
    rows = [(i, text, "zz" if i % 2 else None) for i, text in enumerate(texts)] + [(1000 + i, prose(i, 40), "xx") for i in range(20)]
    rows += [(2000, chars[-1], "zz"), (3000, "\u0561\u0562\u0563 \u0564", None), (3001, "12 34 !", "zz")]
    left = keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in left.collect()} == {i for i, *_ in rows if i < 3000}


def test_ids_equal_the_tokenizer_library(prose):
    texts = [prose(1, 50), "", " \n\n  x ", "don't Été 123,456!!\tok", "日本語 <|im_end|>   end ", "a" * 5000]
    plain = Tokenizer.from_file(TOKENIZER)
    assert [load_encoding(TOKENIZER).encode_ordinary(t) for t in texts] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("text", [
    "one<|endoftext|> two <|endoftext|><|endoftext", "a" + " " * 1_100_000 + "b  c", "<|endoftext|>" + "\n" * 1_100_000,
    "x \n" + "\u3000 " * 550_000 + "\n<|endoftext|>y" + "\t" * 100_001 + "z", " " * 100_000 + "\x1cq",
])
def test_added_tokens_and_long_white_space_equal_the_tokenizer_library(text):
    assert token_ids(TOKENIZER, text).tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_equals_plain_search():
    lengths = np.array([random.Random(i).randrange(1, 101) for i in range(200)])
    room, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        want[int(i)] = (at, 100 - room[at])
        room[at] -= lengths[i]
    assert dict(enumerate(zip(*(x.tolist() for x in first_fit_decreasing(lengths, 100))))) == want


def test_packing_keeps_every_token(docs, no_docs):
    pieces = pack_documents(docs, TOKENIZER, size=256).collect()
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own[:-1]]]).tolist() and sum(n for _, n in own) <= 256
    assert pack_documents(no_docs, TOKENIZER).count() == 0


def test_shards_hold_each_row_once(docs, no_docs):
    found = shuffle_into_shards(docs, shards=5, bucket_bytes=50_000)
    assert found.select("row.*").exceptAll(docs).count() == 0 and found.count() == docs.count()
    slots = [[r.slot for r in found.where(F.col("shard") == i).orderBy("slot").collect()] for i in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert shuffle_into_shards(no_docs).count() == 0


def test_benchmark_windows_equal_brute_force(spark, docs, no_docs, prose):
    own = prose(5, 45).split()
    items = [(1, " ".join(own[3:25])), (2, "TWO, words!"), (3, None), (4, "--"), (5, " ".join(own[10:22])), (6, prose(77, 30)), (None, " ".join(own[30:42]))]
    items = spark.createDataFrame(items, "item_id long, text string")
    windows = []
    for r in items.collect():
        words = re.findall(r"[a-z0-9]+", (r.text or "").lower())
        n = min(10, len(words))
        windows += [(words[i : i + n], r.item_id) for i in range(len(words) - n + 1) if n]
    for block_bytes in (1 << 19, 150):
        for r in benchmark_matches(docs, items, block_bytes=block_bytes).collect():
            words, hit, ids = re.findall(r"[a-z0-9]+", (r.text or "").lower()), set(), set()
            for window, item in windows:
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        ids.add(str(item)) if item is not None else None
            assert (r.n_words, {j for s in r.spans for j in range(s.first_word, s.end_word)}, r["items"]) == (len(words), hit, sorted(ids))
    left = remove_benchmark_text(docs, items, max_share=0.9)
    assert left.columns == docs.columns and not any(" ".join(own[3:13]) in (r.text or "") for r in left.collect())
    assert left.where("doc_id = 43").count() == 0 and left.where("doc_id = 20").first().text == docs.where("doc_id = 20").first().text
    assert remove_benchmark_text(no_docs, items).count() == 0 and benchmark_matches(docs, items.limit(0)).where("size(spans) > 0").count() == 0


def test_short_items_stay_within_longer_texts(spark, prose):
    long = prose(9, 14)
    items = spark.createDataFrame([(1, "yes"), (2, "True or false"), (3, long), (4, "no")], "item_id long, text string")
    everyday = "Yes, no, yes: true or false? True or false, yes or no, yes yes no no yes."
    texts = [everyday, "true or false", "Yes!", "oh yes", f"{prose(10, 40)} yes {long} no {prose(11, 40)}", f"a {long}"]
    left = remove_benchmark_text(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), items)
    assert {r.doc_id: r.text for r in left.collect()} == {0: everyday, 3: "oh yes", 4: texts[4].replace(long, "")}


# Made-up addresses and numbers; 4111 1111 1111 1111 is the usual test card.
@pytest.mark.parametrize("text, want", [
    ("to a.b@c.de, x@y and a@b@c.org.", ["a.b@c.de", "b@c.org"]),
    ("1.2.3.4 1.2.3.400 001.02.3.4.5", ["1.2.3.4", "001.02.3.4"]),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", ["4111 1111 1111 1111"]),
    ("call +1 (743) 555-3824 or +12", ["+1 (743) 555-3824"]),
    ("@" * 2000 + "a" * 20000 + "1" * 20000, []),
])
def test_values_found_by_form(text, want):
    assert [text[a:b] for _, a, b in pii.find_values(text)] == want


def test_revealing_terms_are_masked_everywhere(spark, prose, no_docs):
    # Made-up mails: one surname always comes with one address, other words don't.
    rows = [(i, f"{prose(i, 6)} Dr Vandermolen {prose(i + 50, 1)} at v@mol.en {prose(i + 90, 6)}") for i in range(8)]
    rows += [(100 + i, prose(i + 200, 30)) for i in range(60)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in pii.redact_personal_data(docs).collect()}
    assert all("[TERM]" in found[i] and "[EMAIL]" in found[i] and "Vandermolen" not in found[i] for i in range(8))
    assert all(found[k] == text for k, text in rows[8:])
    assert pii.redact_personal_data(no_docs).count() == 0


def test_names_in_a_fixed_signature_are_masked(spark, prose):
    # Made-up signatures: the first ends different mails, the second only copies of one mail.
    rows = [(i, f"{prose(i, 20)} Jane Vandermolen at jane@x.org or call") for i in range(8)]
    rows += [(50 + i, f"{prose(50, 20)} Carl Ostrowicki at carl@x.org or call") for i in range(8)]
    rows += [(100 + i, f"{prose(i + 200, 30)} call jane") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in pii.redact_personal_data(docs).collect()}
    assert all(found[i].endswith("Jane [TERM] at [EMAIL] or call") for i in range(8))
    assert all(found[i].endswith("Carl Ostrowicki at [EMAIL] or call") for i in range(50, 58))
    assert all(found[k] == text for k, text in rows[16:])


def test_fingerprints_tell_copies_from_others(docs, prose, no_docs):
    prints = {r.doc_id: r for r in fingerprint.with_fingerprint(docs).where("doc_id is not null").collect()}
    assert prints[20].fingerprint == prints[21].fingerprint != prints[22].fingerprint
    assert prints[40].fingerprint == prints[41].fingerprint == prints[42].fingerprint == [] and len(prints[43].fingerprint) == 1
    pairs = fingerprint.with_fingerprint(docs, "text", "a").where("doc_id = 20").select("a").crossJoin(fingerprint.with_fingerprint(docs, "text", "b").select("doc_id", "b"))
    near = {r.doc_id: r.near for r in pairs.select("doc_id", fingerprint.likeness("a", "b").alias("near")).collect()}
    assert near[21] == 1 and near[22] > 0.8 and near[5] == 0
    # The same passage gives the same anchors wherever it stands.
    own = fingerprint.with_anchors(docs.where("doc_id = 20")).first().anchors
    moved = fingerprint.with_anchors(docs.where("doc_id = 20").withColumn("text", F.concat(F.lit("x y z "), "text"))).first().anchors
    assert {(a.word + 3, a.hash) for a in own} <= {(a.word, a.hash) for a in moved}
    assert fingerprint.with_fingerprint(no_docs).count() == 0


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some with the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>\n<\\|im_start|>"), (1, 1, "assistant", "<|"), (1, 2, "assistant", None), (2, None, None, "a\\"), (2, 0, "assis\ntant", "b"), (None, 0, "assistant", "c")]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert chat.read_turns(found[1].formatted) == [("user", turns[0][3]), ("assistant", "<|"), ("assistant", "")]
    assert [chat.unescape(found[1].formatted[s.start : s.end]) for s in found[1].loss] == ["<|", ""]
    assert chat.read_turns(found[2].formatted) == [("", "a\\"), ("assis\ntant", "b")] and len(found[None].loss) == 1


def test_templates_that_rewrite_history_are_marked():
    def latest_only(messages):
        return "".join(m["content"] if m is messages[-1] else "..." for m in messages)

    assert chat.render([("assistant", "one"), ("assistant", "two")], latest_only) == ("...two", [(3, 6)], True)
    assert chat.render([("user", "a"), ("assistant", "a")], chat.turn_markup)[2] is False


@pytest.mark.parametrize("range_bytes", [100, 700, 1 << 24])
def test_archives_give_back_every_page(spark, scratch, range_bytes):
    pages = [(i, f"http://a.example/{i}", f"<p>{i % 7}</p>" * (i % 7 * 50)) for i in range(30)] + [(40, None, None), (41, "u", "\x1f\x08")]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {int(r.record_id.removeprefix("urn:page:")): r for r in read_archives(archives, range_bytes).collect()}
    first = {}
    for page_id, _, html in pages:
        own = first.setdefault(html or "", page_id)
        r = found.pop(page_id)
        assert r.payload_bytes == len(html or "") and r.record_type == ("response" if own == page_id else "revisit")
        assert r.refers_to == (None if own == page_id else f"urn:page:{own}") and (r.payload is None or r.payload.decode() == (html or ""))
    assert not found


@pytest.mark.parametrize("gap", [1, 50, 210, 5000])
def test_words_near_a_value_are_found_across_any_white_space(gap):
    blank = " " * gap
    text = f"far off{blank}one two{blank}Jane Doe is{blank}jane@example.org{blank}or call{blank}Max in{blank}town tomorrow"
    start = text.index("jane@")
    assert pii.words_around(text, start, start + 16, 5) == "one two Jane Doe is or call Max in town".split()
    assert pii.words_around("a b@c.de f", 2, 8, 5) == ["a", "f"]


def test_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://a.example").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 20).alias("html"))
    files = write_archives(pages, scratch + "/archives")
    records = read_archives(files, range_bytes=1000)
    assert records.select(F.spark_partition_id()).distinct().count() > 4
    assert records.where("record_type = 'response'").count() == 400


def test_groups_to_pack_are_bounded_by_text_not_by_documents(spark, prose):
    docs = spark.createDataFrame([(i, prose(i, 6000)) for i in range(12)], "doc_id long, text string")
    pieces = pack_documents(docs, TOKENIZER, size=256, group_pieces=32)
    sizes = pieces.groupBy(F.shiftright("sequence_id", 32)).count().collect()
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 150
