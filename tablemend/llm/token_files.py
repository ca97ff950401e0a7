"""Token-ID files: Parquet tables of token lists, readable by column, row group and page.

Documents are encoded in ascending id order and written with one row each. Token lists are dictionary-encoded;
``doc_id``, ``start_in_shard`` and ``n_tokens`` are delta-encoded, so that metadata reads cost little. Row groups and
pages are small enough for the page index to skip all but the rows that a filter on ``doc_id`` asks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablemend.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, hash_words, released, row_ranges
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "start_in_shard", "n_tokens")},
}
FILE_SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens int, tokens array<int>"
#: A character that encodes to one token; words are joined with it to be encoded together.
MARK = "\x01"


class Encoder:
    """Encodes texts with a ``tokenizers`` file and ends each with ``end_id``.

    ``drops_white_space`` says that the tokenizer ignores white space and the case of A-Z. Then each distinct word is
    encoded once, and up to ``max_words`` of them are remembered by their 64-bit hashes. Where the tokenizer always cuts
    between a letter and punctuation, words are cut there too, as that leaves fewer distinct ones. Special tokens keep
    their case, so texts that hold one in any spelling are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int, drops_white_space: bool = False, max_words: int = 1 << 19):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.end_id, self.drops_white_space, self.max_words = end_id, drops_white_space, max_words
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut_before = bytes(b for b in NOT_ALPHANUMERIC if b not in WHITE_SPACE and self._cuts_before(chr(b)))
        self._forget()

    def _cuts_before(self, mark: str) -> bool:
        """Whether the tokenizer cuts between a letter and ``mark``, whatever follows."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        for text in (f"ab{mark}", f"ab{mark}s", f"ab{mark}cd", f"ab{mark}{mark}", f"ab{mark}1"):
            if splitter is None or (normalizer is not None and normalizer.normalize_str(text) != text):
                return False
            if all(end != 2 for _, (_, end) in splitter.pre_tokenize_str(text)):
                return False
        return True

    def _forget(self) -> None:
        """Of the known words: sorted hashes, where each one's tokens start and how many it has; all tokens."""
        self.known = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.array([self.end_id], np.int32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word; words are encoded in groups, which is faster than one by one."""
        mark = self._ids([MARK])[0]
        groups = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        if len(mark) != 1 or any(MARK in w for w in words):
            return [np.array(x, np.int32) for x in self._ids(words)]
        out: list[np.ndarray] = []
        for ids in self._ids([f" {MARK} ".join(g) for g in groups]):
            ids = np.array(ids, np.int32)
            at = np.flatnonzero(ids == mark[0])
            out += [ids[a:b] for a, b in zip([0, *(at + 1)], [*at, len(ids)], strict=True)]
        return out

    def _knows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode and remember ``words``, whose ``hashes`` are sorted."""
        ids = self._word_ids(words)
        counts = np.array([len(x) for x in ids], np.int64)
        starts = len(self.tokens) + np.cumsum(counts) - counts
        self.tokens = np.concatenate([self.tokens, *ids])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")  # merges two sorted runs
        self.known = known[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the offsets at which each text's begin. A null text has the end id alone."""
        if not self.drops_white_space:
            return self._encode_whole(texts)
        is_whole = np.zeros(len(texts), bool)
        for token in self.special:
            is_whole |= pc.match_substring(texts, token, ignore_case=True).fill_null(False).to_numpy(zero_copy_only=False)
        if not is_whole.any():
            return self._encode_words(texts)
        parts = [self._encode_whole(texts.filter(pa.array(is_whole))), self._encode_words(texts.filter(pa.array(~is_whole)))]
        each = [iter(np.split(ids, offsets[1:-1])) for ids, offsets in parts]
        found = [next(each[0 if whole else 1]) for whole in is_whole]
        return np.concatenate(found), np.concatenate(([0], np.cumsum([len(f) for f in found])))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [[*x, self.end_id] for x in self._ids(["" if t is None else t for t in texts.to_pylist()])]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64)))
        return np.array([i for x in ids for i in x], np.int32), offsets

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = hash_words(texts, cut_before=self.cut_before)
        coded = pa.array(words.hashes).dictionary_encode()  # distinct hashes are numbered as they appear
        distinct, inverse = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        first = np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1))
        if len(self.known) + len(distinct) > self.max_words:
            self._forget()
        new = np.flatnonzero(~self._knows(distinct))
        if len(new):
            new = new[np.argsort(distinct[new])]
            raw = words.data.tobytes()
            spans = zip(words.begins[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.known, distinct)
        # one more "word" after each text, for the end id
        starts, counts = np.append(self.starts[at], 0), np.append(self.counts[at], 1)
        order = np.insert(inverse, words.offsets[1:], len(distinct))
        sizes = counts[order]
        ends = np.cumsum(sizes)
        ids = self.tokens[np.repeat(starts[order] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        last = ends[words.offsets[1:] + np.arange(len(texts))]
        return ids, np.concatenate(([0], last))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, end_id: int, drops_white_space: bool) -> Encoder:
    return Encoder(tokenizer_json, end_id, drops_white_space)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, drops_white_space: bool = False
) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path``, one file for each range of ids.

    Rows with equal ids are ordered by text; null ids come first. ``tokenizer_json`` is the content of the
    tokenizer's file, which reaches the executors with the tasks.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value, end_id, drops_white_space)
        shard, start = TaskContext.get().partitionId(), 0
        for whole in released(batches):
            for first, last in row_ranges(whole.column(1)):
                batch = whole.slice(first, last - first)
                ids, offsets = encoder.encode(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.full(len(batch), shard, np.int32)),
                        pa.array(offsets[:-1] + start),
                        pa.array(np.diff(offsets).astype(np.int32)),
                        pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids)),
                    ],
                    ["doc_id", "shard", "start_in_shard", "n_tokens", "tokens"],
                )
                start += int(offsets[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        tokens = batch.column("tokens")
        offsets = tokens.offsets.to_numpy()
        ids = np.ascontiguousarray(tokens.values.to_numpy(), "<u4").view(np.uint8)
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("shard"),
                batch.column("start_in_shard"),
                pa.array(np.diff(offsets).astype(np.int64)),
                pa.array(sums, pa.int64()),
            ],
            ["doc_id", "shard", "start_in_shard", "n_tokens", "ids_crc32"],
        )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read from token files.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is taken over the document's ids as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    totals = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    index = files.select("doc_id", "shard", "start_in_shard", "tokens").mapInArrow(
        _checksums, "doc_id long, shard int, start_in_shard long, n_tokens long, ids_crc32 long"
    )
    return index.join(F.broadcast(totals), "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32"
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", folder: str | None = None
) -> DataFrame:
    """Write all documents as token files below the shared folder and return the index read back from them.

    ``tokenizer`` is a file in ``folder``, by default the one that TOKENIZER_DIR names; it must ignore white space.
    """
    docs = read_named(spark, data_dir, "documents", ["doc_id", "text"])
    return index_of_encoded(docs, tokenizer, folder)


def index_of_encoded(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files below the shared folder, each ended with id 2, and return their index."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        content = file.read()
    path = new_work_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, content, end_id=2, drops_white_space=True)
    return read_token_index(docs.sparkSession, path)
