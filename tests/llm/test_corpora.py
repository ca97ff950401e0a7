"""Operators over whole corpora, against brute force or exact round trips."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablemend.llm import jaccard_join, mixture, token_files, tree_weighting


def _shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("region", [jaccard_join.REGION_SHINGLES, 2_500, 600])
def test_near_duplicates_match_brute_force(spark, region):
    random = np.random.default_rng(3)
    rows, base = [], [f"w{i}" for i in random.integers(0, 500, 120)]
    for i in range(60):
        words = list(base) if i % 2 else [f"w{j}" for j in random.integers(0, 500, random.integers(1, 60))]
        for place in random.integers(0, len(words), random.integers(0, 7)):
            words[place] = f"v{random.integers(0, 9)}"
        rows.append((len(rows), " ".join(words)))
    rows += [(60, rows[3][1].upper()), (61, None), (62, " "), (63, "one"), (64, "ONE")]
    sets = [_shingles(t, 4) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs, 4, 85, region_shingles=region).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), root[i]) for i in range(len(rows))]


def test_linked_sets_meet_in_a_region():
    random = np.random.default_rng(11)
    base = random.integers(0, 2**62, 200).astype(np.uint64)
    sets = [np.unique(np.where(random.random(200) < random.random() * 0.3, random.integers(0, 2**62, 200).astype(np.uint64), base)) for _ in range(150)]
    distances = np.array([[1 - len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in sets] for a in sets])
    is_home = random.random(150) < 0.7
    entered = jaccard_join.nearest_regions(distances[:, :8], is_home, 85)
    home = distances[:, :8].argmin(axis=1)
    assert not entered.all()
    for a, b in zip(*np.nonzero(distances <= 0.15), strict=True):
        if is_home[a] and is_home[b]:
            assert entered[a, home[b]] or entered[b, home[a]]
        elif is_home[a]:
            assert entered[b, home[a]]


def test_only_sets_with_possible_links_stay_in_a_group(spark):
    random = np.random.default_rng(7)
    sets = [np.unique(random.integers(0, 2**64, random.integers(20, 900), np.uint64)) for _ in range(300)]
    linked = [np.append(s[len(s) // 12 :], np.uint64(i)) for i, s in enumerate(sets[:40])]
    rows = [
        (group, node, len(s), jaccard_join.outline(s))
        for group, members in enumerate([sets[:150], sets[150:] + linked, sets[:40] + linked, [sets[0]]])
        for node, s in enumerate(members)
    ]
    frame = spark.createDataFrame([(100_000 * g + n, g, size, o) for g, n, size, o in rows], "node long, group long, n_shingles long, outline binary")
    kept = jaccard_join._with_possible_links(frame.select("node", "group"), frame.drop("group"), 80).collect()
    assert sorted(map(tuple, kept)) == [(200_000 + n, 2) for n in range(80)]


def test_outlines_tell_large_sets_apart():
    random = np.random.default_rng(7)
    sets = [np.unique(random.integers(0, 2**64, size, np.uint64)) for size in random.integers(500, 20_000, 120)]
    linked = [np.append(s[len(s) // 12 :], np.uint64(i)) for i, s in enumerate(sets[:20])]
    sizes = np.array([len(s) for s in sets + linked])
    found = jaccard_join.may_be_linked([jaccard_join.outline(s) for s in sets + linked], sizes, 80)
    assert np.flatnonzero(found).tolist() == [*range(20), *range(120, 140)]


def test_a_large_cluster_is_copied_a_bounded_number_of_times(spark):
    random = np.random.default_rng(5)
    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(600):
        words = list(base)
        for place in random.integers(0, 200, 1 + (i % 9 == 0)):
            words[place] = f"v{random.integers(0, 10**6)}"
        rows.append((i, " ".join(words)))
    sets = list(jaccard_join.text_sets(pa.array([t for _, t in rows]), 4))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    known = [(i, i, len(s), jaccard_join.digest(s)) for i, s in enumerate(sets)]
    distinct = spark.createDataFrame(known, "node long, doc_id long, n_shingles long, set_id binary")
    large = spark.createDataFrame([(1, i, sum(map(len, sets))) for i in range(600)], "group long, node long, total long")
    groups, ties = jaccard_join.fitting_groups(large, distinct, texts, 4, 85, 6_000)
    assert groups.count() < 3 * 600
    assert ties.select("a").distinct().count() > 500


def test_mixture_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, ["a", "b", None][i % 7 % 3], i % 13, None) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    found = mixture.mix(docs).toPandas().merge(docs.toPandas().drop(columns="size"), on="doc_id")
    by_source = found.groupby("source", dropna=False).agg({"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    assert len(found) == 500 and (found["taken"] <= 2 * found["size"]).all()
    assert (by_source["size"] == by_source["source_size"]).all() and (by_source["target"] <= 2 * by_source["size"]).all()
    assert abs(by_source["target"].sum() - 1.5 * by_source["size"].sum()) < 1e-6
    assert (abs(by_source["taken"] - by_source["target"]) < 1).all()
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    assert mixture.mixed_documents(odd_docs, labels).columns == odd_docs.columns
    assert mixture.mixed_documents(no_docs, labels).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    texts = ["The cat's mat, THE\nCat.", None, "", "a\x01b İstanbul é  x\x1cy", "x" * 9000, "<|endoftext|> 123 中文"]
    docs = spark.createDataFrame([(5 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "t"), content, end_id=2, drops_white_space=True)
    start = 0
    for row in token_files.read_token_index(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[5 - row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    metadata = pq.ParquetFile(next((tmp_path / "t").glob("part-*"))).metadata.row_group(0)
    encodings = {metadata.column(i).path_in_schema.split(".")[0]: metadata.column(i).encodings for i in range(5)}
    assert "DELTA_BINARY_PACKED" in encodings["doc_id"] and "RLE_DICTIONARY" in encodings["tokens"]


def test_special_tokens_keep_their_case(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    texts = ["a <|endoftext|> b", "a <|ENDOFTEXT|> b", None, "x<|endoftext|>y", "plain"]
    for order in (texts, texts[::-1]):
        ids, offsets = token_files.Encoder(content, 2, drops_white_space=True).encode(pa.array(order))
        expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in order]
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected


def test_words_are_encoded_once_whatever_punctuation_follows():
    from tokenizers import Tokenizer, pre_tokenizers

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        cutting = Tokenizer.from_str(file.read())
    whole = Tokenizer.from_str(cutting.to_str())
    whole.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(False, use_regex=False)])
    words = ["The", "cat", "saw", "zephyrs", "naïve", "x2"]
    texts = [" ".join(w + mark for w in words) for mark in ("", ",", ".", "...", "'s", "'clock", "=\u0338")] + ["it's o'clock-ish, isn't_it", "é."]
    for tokenizer, most in ((cutting, 40), (whole, 60)):
        encoder = token_files.Encoder(tokenizer.to_str(), 2, drops_white_space=True)
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected
        assert len(encoder.known) < most


def test_stages_keep_clashing_columns_and_one_of_each_repeated_row(spark):
    text = "one of the many texts that are near copies of each other in this small table of documents"
    other = "nothing like the rest " * 3
    rows = [(1, text, "a", 5), (1, text, "a", 5), (2, text.upper(), "b", 6), (3, other, None, 7), (3, other, None, 7), (4, None, "c", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _repeated string, mixed_id int")
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3], rows[5]]
    mixed = mixture.mixed_documents(docs.withColumn("source", F.lit("s")), spark.createDataFrame([], "doc_id long, quality int"))
    assert {tuple(r)[:4] for r in mixed.collect()} <= set(rows)


def test_context_tree_is_a_distribution_and_base_scores_are_exact(spark, odd_docs, no_docs):
    texts = ["abracadabra " * 5, "the cat the dog", "THE cat", None, "unseen words é"]
    rows = [(i, t, i == 4) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    seen = next(tree_weighting.contexts_of(pa.array(texts)))
    keys = np.unique(np.concatenate([np.unique(seen[0])[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)]))
    counts = np.array([np.sum((seen[0] << np.uint64(8) | seen[1]) == k) for k in keys], float)
    odds, left, *_ = tree_weighting.weigh(keys, counts, 0, tree_weighting.DEPTH)
    assert not left.any() and np.allclose(odds.prod(axis=0).reshape(-1, 256).sum(axis=1), 1, atol=1e-4)
    words = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for ws in words[:4] for w in ws)
    total = sum(counts.values())
    for row in tree_weighting.score(docs).collect():
        own = words[row["doc_id"]]
        expected = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert abs(row["base_score"] - expected) < 1e-6 and row["score"] < 0
    for odd, n in ((odd_docs, 7), (no_docs, 0)):
        assert tree_weighting.score(odd.withColumn("held_out", F.lit(False))).count() == n
        assert jaccard_join.near_duplicates(odd).count() == n


def test_rare_contexts_keep_their_nodes_in_a_large_corpus(spark):
    random = np.random.default_rng(5)
    rows = [(i, " ".join(f"{w:x}" for w in random.integers(0, 1 << 20, 15_000)), False) for i in range(20)]
    rows += [(100 + i, "quixotic zephyr", False) for i in range(20)] + [(200, "quixotic zephyr", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    assert tree_weighting.score(docs).filter("held_out").first()["bits_per_byte"] < 1.5


def test_contexts_are_joined_only_if_they_exceed_the_executors_memory(spark, monkeypatch):
    rows = [(i, f"the cat number {i % 7} sat on mat {i}", i % 5 == 0) for i in range(60)] + [(60, None, False), (61, "", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    texts = docs.selectExpr("text", "not held_out as training")
    frequent, others = tree_weighting.byte_scores(texts)
    n = frequent.count()
    assert n > 100 and others.count() == 0
    in_memory = {r["doc_id"]: r["score"] for r in tree_weighting.score(docs).collect()}
    monkeypatch.setattr(tree_weighting, "FREQUENT_CONTEXTS", n // 2)
    frequent, others = tree_weighting.byte_scores(texts)
    assert 0 < frequent.count() <= n // 2 and frequent.count() + others.count() == n
    joined = {r["doc_id"]: r["score"] for r in tree_weighting.score(docs).collect()}
    assert joined == pytest.approx(in_memory, rel=1e-5)
