"""Alignment of two tokenizers against one that goes through each text token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablemend.llm import token_alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The  quick\tbrown \n fox, isn't it?  x　 y  z",
    " leading and trailing ",
    "Étion dans çouelle, naïve café — “quoted” 12345 67",
    "<|endoftext|> <s> <0x41> ▁ not spelt",
    "<|endoftext|> <s> <0x41> spelt",
    "日本語のテキスト 😀 emoji x" * 3,
    None,
    "",
    " ",
    "\n",
    "a b c d e f g",
    "\x00 \x85 \x1f y\x1c z",
    "word " * 30_000,
]


def brute_force(rows: list[tuple], folder: str) -> dict[int, tuple]:
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bpe_bytes = token_alignment._byte_level_alphabet()

    def piece(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    found, counts = {}, Counter()
    for doc_id, text in rows:
        found[doc_id] = ([], [], [], [])
        if not text:
            continue
        a = bpe.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        spelt_a = [bytes(bpe_bytes[c] for c in bpe.id_to_token(i)) for i in a]
        spelt_b = [piece(i) for i in b]
        if not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            continue
        ends, groups, links = {}, [], []
        at = 0
        for i, (token, spelling) in enumerate(zip(a, spelt_a, strict=True)):
            at += len(spelling)
            ends[at] = (i, token)
        at, from_a, from_b = 0, 0, 0
        for j, (token, spelling) in enumerate(zip(b, spelt_b, strict=True)):
            at += len(spelling)
            if at in ends:
                i, other = ends[at]
                links.append((other, token))
                groups.append(",".join(map(str, a[from_a : i + 1])) + "|" + ",".join(map(str, b[from_b : j + 1])))
                from_a, from_b = i + 1, j + 1
        counts.update(links)
        found[doc_id] = (a, b, groups, links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {
        doc_id: (
            len(a),
            len(b),
            len(groups),
            len(links),
            sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
        )
        for doc_id, (a, b, groups, links) in found.items()
    }


@pytest.fixture
def files() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


@pytest.mark.parametrize("most_chunks", [300_000, 3])
def test_alignment_of_odd_texts(spark, files, monkeypatch, most_chunks):
    monkeypatch.setattr(token_alignment, "MOST_CHUNKS", most_chunks)
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, "x", t) for i, t in rows], "doc_id long, links string, text string")
    got = {r[0]: tuple(r[1:]) for r in token_alignment.align_tokens(docs, *files).collect()}
    assert got == brute_force(rows, os.environ["TOKENIZER_DIR"])
    assert got[4][0] == 0 and got[5][0] > 0


def test_alignment_of_the_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    got = {r[0]: tuple(r[1:]) for r in token_alignment.align_documents(spark, sf0001).collect()}
    assert got == brute_force([tuple(r) for r in docs.collect()], os.environ["TOKENIZER_DIR"])


def test_small_batches_do_not_keep_the_whole_one_in_memory():
    whole = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": ["x" * 100_000] * 100})
    parts = list(token_alignment._small(iter([whole]), "text"))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([whole]))
    assert max(p.get_total_buffer_size() for p in parts) < 3 << 20


def test_no_documents(spark, files):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
