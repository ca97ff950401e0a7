"""Operators that look at one text at a time, against plain versions of the same rules."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablemend.llm import fingerprints, language_id, license_scan, secret_scan, toxicity
from tablemend.llm.words import hash_words


def test_words_are_split_and_folded_like_the_pattern():
    texts = ["The cat", "cat\tthe\x0b ", None, "", "É é x", "x" * 300_000 + " the", "the"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    found = hash_words(pa.array(texts))
    assert np.diff(found.offsets).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    pairs = set(zip(flat, found.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(flat)) == len(set(found.hashes.tolist()))


@pytest.mark.parametrize("seed", range(20))
def test_winnowing_keeps_the_rightmost_minimum_of_each_window(seed):
    random = np.random.default_rng(seed)
    text = "".join(random.choice(list("abé"), random.integers(1, 60)))
    gram, window = (int(x) for x in random.integers(1, 9, 2))
    size = min(gram, len(text))
    hashes = [int(fingerprints.winnow(text[i : i + size], size, 1)[0][0]) for i in range(len(text) - size + 1)]
    kept = []
    for i in range(len(hashes) - min(window, len(hashes)) + 1):
        part = hashes[i : i + window]
        place = i + max(j for j, h in enumerate(part) if h == min(part))
        if not kept or kept[-1] != (hashes[place], place):
            kept.append((hashes[place], place))
    assert [(int(h), int(p)) for h, p in zip(*fingerprints.winnow(text, gram, window), strict=True)] == kept


@pytest.mark.parametrize("size", [50, 75, 100, 150, 200])
def test_short_texts_with_a_common_half_are_alike(size):
    random = np.random.default_rng(size)
    for _ in range(50):
        text, other = ("".join(random.choice(list("abcdefghij klmnop"), size)) for _ in range(2))
        edited = text[: size - size // 2] + other[: size // 2]
        assert fingerprints.likeness(fingerprints.winnow(text)[0], fingerprints.winnow(edited)[0]) > 0


def test_each_text_meets_the_next_one(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i * 7 % 50, f"text {i * 7 % 50}") for i in range(50)], "doc_id long, text string")
    found = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next_text(docs).collect()}
    assert found == {i: f"text {(i + 1) % 50}" for i in range(50)}
    assert fingerprints.with_next_text(odd_docs).count() == 7
    assert fingerprints.with_next_text(no_docs).count() == 0


def test_secrets_keep_fixed_spans_and_add_owned_tokens(spark):
    # made-up credentials for the test
    owned, copied = "Zk3vQ9xTr7LmP2sWd8Yb", "Ab1Ab1Ab1Ab1Ab1Ab1Ab1"
    rows = [(1, "a", f"Password = 'hunter2hunter2' {owned}"), (2, "a", "AKIA" + "Z" * 12 + " " + "0f" * 16), (3, None, None)]
    rows += [(10 + i, f"s{i}", f"see {copied}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["found"]] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {1: [("assign", 0), ("token", 28)], 2: [("access", 0), ("hex", 17)], 3: [], **{10 + i: [] for i in range(5)}}


def test_secrets_match_a_plain_count_of_owners(spark):
    # credentials made up for the test
    random = np.random.default_rng(5)
    tokens = [f"Tk{i}aB3xYz{i}Qw9LmN0pRsT" for i in range(12)]
    pieces = [*tokens, "password=" + tokens[0], "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "api_key: 'abc'", "é", "TOKEN = x"]
    rows = [(i, f"s{random.integers(6)}", random.choice(["", " ", "\n"]).join(random.choice(pieces, 6))) for i in range(60)]
    owners, spans = {}, {}
    for i, source, text in rows:
        base = secret_scan.base_spans(text)
        covered = {p for _, start, end, _ in base for p in range(start, end)}
        spans[i] = base + [
            ("token", *m.span(), m[0])
            for m in re.finditer("[A-Za-z0-9+/_-]{20,}", text)
            if re.search("[0-9]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0]) and covered.isdisjoint(range(*m.span()))
        ]
        for *_, value in spans[i]:
            owners.setdefault(value, set()).add(source)
    expected = {
        i: sorted((start, end, k, len(owners[v])) for k, start, end, v in found if k != "token" or len(owners[v]) <= 2)
        for i, found in spans.items()
    }
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = secret_scan.scan_secrets(docs).collect()
    assert {r.doc_id: sorted((s.start, s.end, s.kind, s.owners) for s in r.found) for r in found} == expected
    kinds = [k for f in expected.values() for _, _, k, _ in f]
    assert {"assign", "access", "hex", "token"} == set(kinds) and len(expected) == 60


def test_license_expressions():
    parse = license_scan.parse_expression
    assert parse("MIT OR Apache-2.0 AND BSD-3-Clause */") == [{"mit"}, {"apache-2.0", "bsd-3-clause"}]
    assert parse("(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0") == [
        {"mit", "gpl-2.0 with classpath-exception-2.0"},
        {"apache-2.0", "gpl-2.0 with classpath-exception-2.0"},
    ]
    assert parse("OR MIT") is None and parse("") is None and parse("(MIT") is None


def test_license_expressions_with_many_combinations_keep_their_labels():
    text = " AND ".join(f"(a{i} OR b{i})" for i in range(40))
    row = next(license_scan.license_evidence(iter([pd.Series([f"SPDX-License-Identifier: {text}"])]))).iloc[0]
    assert row["labels"] == ",".join(sorted(f"{x}{i}" for x in "ab" for i in range(40)))
    assert abs(row["score"] - 0.9) < 1e-9 and row["choices"] == [" ".join(license_scan.PART.findall(text.lower()))]


def test_license_phrases_are_found_at_their_words():
    found = license_scan.scan_text("Under CC-BY, cc by; the GENERAL public\nlicense.\n// SPDX-License-Identifier: MIT")
    assert [p for p in found["places"] if p[0] in license_scan.BASE_PHRASES] == [
        ("cc by", 1),
        ("cc by", 3),
        ("general public license", 6),
    ]
    assert found["expressions"] == [[{"mit"}]] and found["n_words"] == 13


def test_license_places_match_a_plain_search():
    random = np.random.default_rng(17)
    parts = ["cc", "CC", "by", "General", "general", "public", "license", "all", "RIGHTS", "reserved", "é", "byé", "İ", "7", "x" * 5000]
    gaps = [" ", "-", "\n", "...", "\x00", "_", ""]
    texts = ["", " "] + ["".join(random.choice(parts) + random.choice(gaps) for _ in range(random.integers(1, 300))) for _ in range(200)]
    found = next(license_scan.license_evidence(iter([pd.Series(texts)])))
    total = 0
    for text, row in zip(texts, found.itertuples(), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [
            (i, label)
            for phrase, label in license_scan.BASE_PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        total += len(places)
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        if places:
            assert (row.first_word, row.last_word) == (min(places)[0], max(places)[0])
        else:
            assert pd.isna(row.first_word) and pd.isna(row.last_word)
    assert total > 100


def test_languages_and_toxicity_on_held_out_rows(spark, sf001):
    found = language_id.identify_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    right = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    toxic = ["what a horrid gloopy day " * 3 + str(i) for i in range(40)]
    plain = ["what a lovely sunny day " * 3 + str(i) for i in range(40)]
    openings = "".join, "This message was sent from a mailing list that you have subscribed to. ".__add__
    for opening in openings:  # texts on their own, and all with one opening
        model = toxicity.learn([opening(t) for t in toxic], [opening(t) for t in plain])
        scores = [np.dot(toxicity.features(opening(t), model.ordinary, model.toxic), model.weights) for t in ("a horrid gloopy hat", "a lovely hat")]
        assert scores[0] > 0 > scores[1]


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").filter("toxic in (0, 1)").select("doc_id", "toxic")
    found = toxicity.score_toxicity(spark, sf001).join(labels, "doc_id").filter("held_out").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.9


def test_odd_rows(spark, odd_docs, no_docs):
    for docs, n in ((odd_docs, 7), (no_docs, 0)):
        model = language_id.train(docs)
        rows = docs.select(language_id.predict(F.col("text"), model, spark).alias("p")).select("p.*").collect()
        assert len(rows) == n and sum(r["lang_pred"] == "und" for r in rows) == (3 if n else 0)
        known = language_id.with_known_language(docs)
        assert known.columns == docs.columns
        lettered = docs.filter("text rlike '[a-z]'")
        assert sorted(known.select("_found", "part").collect(), key=str) == sorted(lettered.select("_found", "part").collect(), key=str)
        assert secret_scan.scan_secrets(docs).count() == n
        evidence = F.pandas_udf(license_scan.license_evidence, license_scan.RESULT)
        assert docs.select(evidence(F.coalesce("text", F.lit(""))).alias("e")).filter("e.n_words >= 0").count() == n
        scores = toxicity.toxicity(F.col("text"), toxicity.learn([], []), spark)
        assert docs.select(scores.alias("s")).filter("s between 0 and 1").count() == n
