"""Exact copies, near duplicates and repeated passages against plain computations on small tables."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.conftest import data_root
from tidewater.llm import exact_dedup, repeated_text, simhash
from tidewater.llm.run_index import RunIndex

SCHEMA = "doc_id bigint, text string, source string"


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(k, text, "a") for k, text in enumerate(texts)], schema)


ODD_TEXTS = ["one two", None, "", "one two", "x", " ", "One two", "é" * 3000, "é" * 3000, "", "one two"]


def test_exact_copies_match_sql(spark):
    path = f"{data_root()}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    want = sorted(con.sql(f"SELECT {', '.join(columns)} FROM ({exact_dedup.EXACT_COPIES_SQL})").fetchall())
    got = sorted(tuple(row) for row in exact_dedup.exact_copies(spark, path).select(*columns).collect())
    assert got == want


@pytest.mark.parametrize("content_hash", [exact_dedup.text_hash, lambda text: F.length(text)])
def test_exact_copies_survive_hash_collisions(spark, content_hash):
    marked = exact_dedup.mark_copies(table(spark, ODD_TEXTS), content_hash=content_hash).collect()
    plain = [text or "" for text in ODD_TEXTS]
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in marked} == {
        k: (plain.index(text), plain.count(text), plain.index(text) == k) for k, text in enumerate(plain)}


def test_drop_copies_keeps_columns_and_odd_rows(spark):
    docs = (table(spark, ODD_TEXTS).withColumn("keep_id", F.lit("own")).withColumn("_hash", F.lit(1))
            .unionByName(spark.createDataFrame([(0, "one two", "a", "own", 1), (None, "one two", "a", "own", 1)],
                                               SCHEMA + ", keep_id string, _hash int")))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.where("doc_id is not null").collect()) == [0, 1, 4, 5, 6, 7]
    assert left.where("doc_id is null").count() == 0
    # A text that no named row has keeps one unnamed row, and two texts under one id both stay.
    more = spark.createDataFrame([(None, "lone", "a"), (None, "lone", "a"), (9, "first", "a"), (9, "second", "a"),
                                  (9, "second", "a")], SCHEMA)
    assert sorted(row.text for row in exact_dedup.drop_copies(more).collect()) == ["first", "lone", "second"]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    parts = [b" ".join(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, limit):
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= limit:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if x == old else x for x in root]
    return root


def near_texts():
    """Made-up texts: groups of copies with a changed word, and odd ones."""
    rng = random.Random(4)
    texts = [None, "", "Ä ä A", "one", "one two\x1fthree", "\t \n"]
    for _ in range(6):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for _ in range(6):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    return texts


def test_near_duplicates_match_all_pairs(spark):
    texts = near_texts()
    prints = [plain_fingerprint(text) for text in texts]
    rows = {row.doc_id: row for row in simhash.near_duplicates(table(spark, texts)).collect()}
    assert [rows[k].fingerprint % 2**64 for k in range(len(texts))] == prints
    assert [rows[k].component_id for k in range(len(texts))] == plain_components(prints, 2)
    left = simhash.drop_near_duplicates(table(spark, texts))
    assert {row.doc_id for row in left.collect()} == set(plain_components(prints, 2))
    assert simhash.near_duplicates(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("lookup_from", [3, 10**6])
def test_links_of_crowded_anchors(spark, monkeypatch, lookup_from):
    monkeypatch.setattr(simhash, "LOOKUP_FROM", lookup_from)
    monkeypatch.setattr(simhash, "PAIRS_HELD", 50)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(80)})
    signed = np.array(prints, np.uint64).view(np.int64)
    import pandas as pd
    anchor, own = simhash.anchors(signed, 2)
    rows = pd.DataFrame({"anchor": anchor, "fingerprint": own}).sort_values(["anchor", "fingerprint"])
    halves = [rows.iloc[:700], rows.iloc[700:]]
    links = pd.concat(simhash._links(iter(halves), 2))
    place = {x: k for k, x in enumerate(signed.tolist())}
    label = simhash.smallest_linked(len(prints), links["fingerprint"].map(place).to_numpy(),
                                    links["linked"].map(place).to_numpy())
    want = plain_components(prints, 2)
    assert [want.index(x) for x in want] == [label.tolist().index(x) for x in label.tolist()]


def test_run_index_matches_brute_force():
    rng = random.Random(1)
    for size in [0, 1, 2, 3, 9, 40, 70] * 6:
        text = bytes(rng.choices(b"a\x00b\xff"[:rng.randint(1, 4)], k=size))
        text = text[:size // 2] * 2 if size > 30 and rng.random() < 0.5 else text
        want = [max((next((k for k in range(len(text)) if text[i + k:i + k + 1] != text[j + k:j + k + 1]
                           or i + k >= len(text)), 0) for j in range(len(text)) if j != i), default=0)
                for i in range(len(text))]
        assert RunIndex.build(np.frombuffer(text, np.uint8)).longest_matches().tolist() == want


def plain_repeats(texts, length):
    """Remaining bytes of each text, by counting every string of ``length`` bytes."""
    seen = {}
    data = [(text or "").encode() for text in texts]
    for text in data:
        for k in range(len(text) - length + 1):
            seen[text[k:k + length]] = seen.get(text[k:k + length], 0) + 1
    kept = []
    for text in data:
        gone = set()
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone.update(range(k, k + length))
        kept.append(bytes(b for k, b in enumerate(text) if k not in gone))
    return kept


@pytest.mark.parametrize("indexed", [0, 3, 1000])
def test_repeated_passages_match_brute_force(spark, indexed):
    rng = random.Random(2)

    def prose(n):
        return "".join(rng.choices("abcdé \n", k=n))

    common = prose(900)
    texts = [None, "", "short", prose(3000), "ab" * 500, prose(400) + common[:420] + prose(50), common, common,
             *(prose(rng.randrange(300)) + common[rng.randrange(300):] + prose(300) for _ in range(8)), "z" * 401]
    cut = repeated_text.remove_repeats(table(spark, texts), 400, indexed_stretches=indexed).collect()
    assert [bytes(row.kept) for row in sorted(cut, key=lambda row: row.doc_id)] == plain_repeats(texts, 400)
    assert repeated_text.remove_repeats(table(spark, texts).limit(0)).count() == 0


def test_repeats_of_long_texts_cross_pieces(spark, monkeypatch):
    rng = random.Random(3)
    text = "".join(rng.choices("abcd", k=2 * repeated_text.PIECE_BYTES + 900))
    passage = text[repeated_text.PIECE_BYTES - 300:repeated_text.PIECE_BYTES + 300]
    cut = {row.doc_id: row for row in repeated_text.remove_repeats(table(spark, [text, "-" * 90 + passage])).collect()}
    start = repeated_text.PIECE_BYTES - 300
    assert [tuple(span) for span in cut[0].spans] == [(start, start + 600)]
    assert [tuple(span) for span in cut[1].spans] == [(90, 690)]
