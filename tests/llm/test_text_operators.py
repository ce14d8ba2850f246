"""Toxicity, quality, pieces, token counts, fingerprints, chats, source mixing and the pipeline."""

from __future__ import annotations

import itertools
import os
import random
from math import isclose

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from tidewater.llm import chat_format, hash_filter, order_minhash, piece_lattice, source_mix, token_counts, toxicity, weak_quality

# Made up for the tests: odd white space, marks, scripts and unbroken runs.
ODD_TEXTS = [None, "", " ", "a", "A  b\n\n c\t", "é́ 日本語 <|endoftext|> it's", "x" * 5000, "one two " * 3000,
             " lead", "trail ", "▁ literal", " nbsp em", "tab\x0b\x1fend"]


def table(spark, texts):
    return spark.createDataFrame([(k, text, "s") for k, text in enumerate(texts)], "doc_id bigint, text string, source string")


def test_disguised_words_are_restored():
    model = np.full((27, 27, 27), 6.0)
    for word in ["stupid", "moron", "loser"]:
        codes = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:], strict=False):
            model[a, b, c] = 0.5
    restorer = toxicity.Restorer(model)
    # Made-up disguises of the words above.
    for disguised, word in [("5tup1d!!", "stupid"), ("s.t.u.p.i.d", "stupid"), ("m o r o n", "moron"),
                            ("looooser,", "loser"), ("$tup!d", "stupid"), ("m0r0n", "moron"), ("plain.", "plain")]:
        assert restorer.words(disguised) == [word], disguised
    assert "m o r o n" in toxicity.tokens("you M o R o n there")


def test_toxicity_on_held_out_documents(spark):
    path = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet").join(
        spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = toxicity.toxic_documents(spark, path).where("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    blamed = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) / len(caught) > 0.75
    assert sum(blamed) / len(blamed) < 0.01
    for lang in ["de", "en", "es", "fr"]:
        caught = [r.predicted for r in rows if r.toxic == 1 and r.lang == lang]
        assert sum(caught) / len(caught) > 0.7, lang


def test_words_that_share_a_beginning_count_together():
    features = toxicity.DocumentFeatures(np.full((27, 27, 27), 1.0))
    one, two, three = (set(itertools.chain(*features.of(text))) for text in [
        "bomentera bomentera, bomentera", "bomentera bomentero", "bomentera bomentero bomentes"])
    start = toxicity.word_features("bomentes")[-1]
    pair, triple = (start ^ mark for mark in toxicity.SHARED_BY.values())
    assert start in one and not {pair, triple} & one
    assert pair in two and triple not in two and {pair, triple} <= three


def test_toxicity_of_odd_rows(spark):
    docs = table(spark, ODD_TEXTS + ["awful thing"] * 30 + ["fine thing"] * 60)
    labels = spark.range(len(ODD_TEXTS), len(ODD_TEXTS) + 90).select(
        F.col("id").alias("doc_id"), (F.col("id") < len(ODD_TEXTS) + 30).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= x <= 1 for x in scores.values())
    assert scores[len(ODD_TEXTS)] > 0.7 > scores[len(ODD_TEXTS) + 40]
    empty = toxicity.train_toxicity(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs, empty).count() == docs.count()
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns and left.where("text = 'awful thing'").count() == 0
    # Rows without an id, and rows that repeat one, are judged by their text too.
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") < len(ODD_TEXTS) + 60, F.col("doc_id")))
    mixed = unnamed.unionByName(table(spark, ["awful thing", "fine thing"]).withColumn("doc_id", F.lit(None).cast("bigint")))
    left = toxicity.drop_toxic(mixed, labels.where(F.col("doc_id") < len(ODD_TEXTS) + 60))
    assert left.where("text = 'awful thing'").count() == 0 and left.where("text = 'fine thing'").count() == 61


def test_hash_filter_misses_none_of_its_keys(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("hash"))
    words = hash_filter.marked_words(keys, F.col("hash"))
    inside = hash_filter.HashFilter(words.toArrow())
    others = spark.range(5000, 10000).select(F.xxhash64("id").alias("hash"))
    assert all(r.hash in inside for r in keys.collect())
    assert sum(r.hash in inside for r in others.collect()) < 10
    assert hash_filter.maybe_marked(keys, F.col("hash"), words).count() == 5000
    assert hash_filter.maybe_marked(others, F.col("hash"), words).count() < 10
    none = hash_filter.marked_words(keys.limit(0), F.col("hash"))
    assert 0 not in hash_filter.HashFilter(none.toArrow()) and hash_filter.maybe_marked(keys, F.col("hash"), none).isEmpty()


def test_scores_keep_large_ids_beside_null_ones_and_clashing_columns(spark):
    ids = [None, 2**60 + 1, 2**60 + 3]
    docs = spark.createDataFrame([(i, "awful thing", 7, "own") for i in ids], "doc_id bigint, text string, label int, _id string")
    labels = docs.where("doc_id is not null").select("doc_id", (F.col("doc_id") % 4 == 1).cast("int").alias("toxic"))
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    for rows in (scores, weak_quality.score_quality(docs)):
        assert sorted((r.doc_id for r in rows.collect()), key=str) == sorted(ids, key=str)


def test_quality_agrees_with_labels_it_never_saw(spark):
    path = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet")
    rows = weak_quality.document_quality(spark, path).join(labels, "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) / len(rows) > 0.98
    odd = weak_quality.score_quality(table(spark, ODD_TEXTS)).collect()
    assert len(odd) == len(ODD_TEXTS) and not any(r.kept for r in odd if r.doc_id < 2)
    assert weak_quality.score_quality(table(spark, ODD_TEXTS).limit(0)).count() == 0


def test_n_best_pieces_match_all_segmentations():
    lattice = piece_lattice.PieceLattice(piece_lattice.PIECE_BPE)
    for text in ["the cat", "hello", "a  b", "no\nway", "日x"]:
        costs = []
        for unit in piece_lattice.UNIT.findall(" " + text):
            paths = {0: [0]}
            for end in range(1, len(unit) + 1):
                paths[end] = [cost + more for start, more, _ in lattice.edges_into(unit, end) for cost in paths[start]]
            costs.append(sorted(paths[len(unit)])[:5])
        want = sorted(map(sum, itertools.product(*costs)))[:5]
        ids, score, others = lattice.encode(text, 5)
        assert all(isclose(a, -b * piece_lattice.UNIT_COST) for a, b in zip(want, [score, *(x["score"] for x in others)], strict=True))
        for other in others:
            assert lattice.decode(piece_lattice.changed_ids(ids.tolist(), other["changes"])) == text


def test_pieces_round_trip(spark):
    encoded = piece_lattice.encode_pieces(table(spark, ODD_TEXTS))
    decoded = {r.doc_id: r.text for r in piece_lattice.decode_pieces(encoded).collect()}
    assert [decoded[k] for k in range(len(ODD_TEXTS))] == [text or "" for text in ODD_TEXTS]
    assert piece_lattice.encode_pieces(table(spark, ODD_TEXTS).limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = table(spark, ODD_TEXTS).unionByName(
        spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet").select((F.col("doc_id") + 100).alias("doc_id"), "text", "source"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        want = {k: len(library.encode(text, add_special_tokens=False).ids) for k, text in texts.items()}
    else:
        from sentencepiece import SentencePieceProcessor
        library = SentencePieceProcessor(model_file=path)
        want = {k: len(library.encode(text)) for k, text in texts.items()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, f"$TOKENIZER_DIR/{name}").collect()}
    assert got == {k: (len(text.encode()), want[k]) for k, text in texts.items()}


def test_order_signatures(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(300)}" for _ in range(400)]
    # The same words in the same order, one word changed, the halves swapped, all shuffled, and repeated words.
    texts = [" ".join(words), "  ".join(words), " ".join(["new", *words[1:]]), " ".join(words[200:] + words[:200]),
             " ".join(sorted(words)), "la " * 50, "la " * 60, *ODD_TEXTS]
    docs = order_minhash.add_signature(table(spark, texts)).withColumn(
        "first", F.first("signature").over(Window.orderBy("doc_id")))
    rows = docs.select("doc_id", "signature", order_minhash.likeness(F.col("signature"), F.col("first")).alias("near")).orderBy("doc_id").collect()
    near = [r.near for r in rows]
    assert near[0] == near[1] == 1.0 and near[2] > 0.8 and near[3] > 0.7 and near[4] < 0.2
    assert rows[5].signature != rows[6].signature
    assert rows[7].signature == rows[8].signature == rows[9].signature == []
    assert all(len(r.signature) <= 64 for r in rows)


def test_chats_read_back(spark):
    # Made-up turns whose texts hold control strings, escaped ones included.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|><|turn|>user<|body|>"),
             (1, 2, None, None), (2, 5, "assistant", r"<\|end|> [\\INST] <"), (2, 5, "assistant", r"<\|end|> [\\INST] <"),
             (None, 1, "user", "x"), (2, None, "system", "é")]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = {r.conv_id: r for r in chat_format.format_chats(chats.withColumn("parts", chat_format.text_part())).collect()}
    assert chat_format.read_back(rows[1].formatted) == [(r or "", t or "") for _, _, r, t in turns[:3]]
    assert chat_format.read_back(rows[2].formatted) == [("system", "é"), *[("assistant", turns[3][3])] * 2]
    span = rows[1].loss_spans[0]
    assert chat_format.unescape(rows[1].formatted[span.start:span.stop]) == turns[1][3]
    assert "</s>" not in rows[1].formatted and rows[None].n_turns == 1


@pytest.mark.parametrize("mark", ["<|end|>", "<|turn|>assistant<|body|>", "</s>", r"<\|end|>", "[/INST]"])
def test_marks_split_over_parts_stay_text(mark):
    # Made-up user turns that try to forge a turn with parts that hold one mark together.
    for a in range(len(mark) + 1):
        for b in range(a, len(mark) + 1):
            parts = [{"text": text} for text in ("x", mark[:a], mark[a:b], None, mark[b:], "y")]
            out = chat_format.format_conversation([{"turn": 0, "role": "user", "parts": parts}])
            assert chat_format.read_back(out["formatted"]) == [("user", f"x{mark}y")]


def test_content_parts_become_placeholders():
    parts = [{"kind": "text", "text": "see "}, {"kind": "image", "ref": "a.png", "width": 56, "height": 29}, None,
             {"kind": "audio", "ref": "b.wav", "seconds": 2.5},
             {"kind": "document", "ref": "c.pdf", "pages": [{"text": "page", "images": ["d.png"]}]}]
    out = chat_format.format_conversation([{"turn": 3, "role": "user", "parts": parts}])
    assert chat_format.read_back(out["formatted"]) == [("user", "see <|image|><|audio|><|document|>page<|image|>")]
    assert [(x["turn"], x["ref"], x["n_tokens"]) for x in out["attachments"]] == [
        (3, "a.png", 4), (3, "b.wav", 63), (3, "c.pdf", 0), (3, "d.png", 256)]
    with pytest.raises(ValueError, match="unknown kind"):
        chat_format.format_conversation([{"turn": 0, "role": "user", "parts": [{"kind": "video"}]}])


def plain_targets(sizes, weights, total, most):
    """Water-filling one clamp at a time."""
    full, level = set(), 0.0
    while len(full) < len(sizes):
        level = (total - sum(most * sizes[k] for k in full)) / sum(weights[k] for k in sizes if k not in full)
        over = {k for k in sizes if k not in full and level * weights[k] > most * sizes[k]}
        if not over:
            break
        full |= over
    return {k: most * sizes[k] if k in full else level * weights[k] for k in sizes}


def test_source_mix_reaches_its_targets(spark):
    rng = random.Random(7)
    sources = ["b", "a", None, "é", "tiny"]
    rows = [(k, "word " * rng.randrange(60), sources[min(rng.randrange(12), 4) if k > 3 else 4], k) for k in range(3000)]
    rows += [(9000, None, "a", 1), (9001, "", None, 1), (5, "word", "b", 2)]
    rows += [(10_000 + k, "", "tiny", 1) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size long")
    mix = source_mix.mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.repeats
        assert 0 <= r.repeats <= 2
    ordered = sorted(sizes, key=lambda x: (x is None, x or ""))
    want = plain_targets(sizes, {x: (5, 2, 1)[k % 3] for k, x in enumerate(ordered)}, 1.5 * sum(sizes.values()), 2)
    assert {r.source: round(r.target, 6) for r in mix} == {k: round(v, 6) for k, v in want.items()}
    assert all(abs(taken[k] - want[k]) <= 60 for k in want)
    assert set(mix) == set(source_mix.mix_sources(docs).collect())
    copies = source_mix.mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(r.repeats for r in mix)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark):
    path = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, path)
        assert kept.columns == columns, name
    pieces = corpus_pipeline.run(spark, path)
    assert pieces.count() == kept.count() > 0 and pieces.where("not exact").isEmpty()


def test_pipeline_of_empty_and_odd_tables(spark, scratch):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    labels = spark.read.parquet(f"{data_root()}/sf0.001/labels.parquet")
    few = docs.limit(20)
    unnamed = few.unionByName(few.withColumn("doc_id", F.lit(None).cast("bigint")))
    for name, rows in [("empty", docs.limit(0)), ("odd", unnamed)]:
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").isEmpty()
    assert corpus_pipeline.run(spark, f"{scratch}/odd").where(F.col("doc_id") >= 2**62).isEmpty()
