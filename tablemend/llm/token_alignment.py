"""Where the tokens of two tokenizers end together, and which tokens they pair up most often.

A byte-level BPE (A) and a sentencepiece model (B) cut the same text, with a space before it. Work is done on Arrow
arrays. Texts are first cut into chunks that neither tokenizer reads across, so each distinct chunk is aligned once: its
tokens are flattened, their byte lengths summed up within the chunk, and the two lists of ends joined. Documents are then
put together from their chunks. Counts of linked pairs are taken for each batch and merged by Spark.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablemend.llm.words import hand_back_memory, released, row_ranges, text_bytes
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named

#: Distinct chunks whose alignment a task remembers.
MOST_CHUNKS = 150_000
#: Chunks that are tokenized at once.
ENCODED_AT_ONCE = 10_000
#: Chunks that are joined to one text for that.
JOINED = 50
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


def _byte_level_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns the tokens of both tokenizers; remembers what it found for each chunk."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bpe = Tokenizer.from_str(tokenizer_json)
        self.bpe.encode_special_tokens = True  # their strings within texts are ordinary text
        self.bpe.no_padding()
        self.bpe.no_truncation()
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        alphabet = _byte_level_alphabet()
        vocabulary = self.bpe.get_vocab()
        entries = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            entries[i] = bytes(alphabet[c] for c in entry) if all(c in alphabet for c in entry) else entry.encode()
        self.bytes_a = pa.array(entries, pa.binary())
        self.bytes_b = pa.array([self._piece_bytes(i) for i in range(self.pieces.get_piece_size())], pa.binary())
        self.ids = pa.array([str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))])
        #: A linked pair (a, b) is kept as the number a * n_pieces + b.
        self.n_pieces = len(self.bytes_b)
        self.pair_type = np.uint32 if len(self.bytes_a) * self.n_pieces <= 1 << 32 else np.uint64
        self._forget()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known = self._align(pa.array([], pa.string()))

    def _tokens_of_each(self, chunks: pa.Array) -> list[pa.Array]:
        texts = chunks.to_pylist()
        found_a = [e.ids for e in self.bpe.encode_batch_fast(texts, add_special_tokens=False)]
        found_b = self.pieces.encode([t[1:] for t in texts], num_threads=1)  # it adds the space itself
        return [pa.array(found, pa.list_(pa.int32())) for found in (found_a, found_b)]

    def _tokens_of_all(self, chunks: pa.Array) -> list[pa.Array] | None:
        """Tokens of chunks that are encoded as few texts, which is faster; none if a token crosses the end of a chunk."""
        data, bounds = text_bytes(chunks)
        cuts = [*bounds[:-1:JOINED], bounds[-1]]
        texts = [data[a:b].tobytes().decode() for a, b in pairwise(cuts)]
        found_a = [e.ids for e in self.bpe.encode_batch_fast(texts, add_special_tokens=False)]
        found_b = self.pieces.encode([t[1:] for t in texts], num_threads=1)
        out = []
        for found, spelling in ((found_a, self.bytes_a), (found_b, self.bytes_b)):
            ids = np.array(list(chain.from_iterable(found)), np.int32)
            joined, ends = text_bytes(spelling.take(pa.array(ids)))
            last = np.searchsorted(ends, bounds)
            if not np.array_equal(joined, data) or not np.array_equal(ends[last], bounds):
                return None
            out.append(pa.ListArray.from_arrays(pa.array(last, pa.int32()), pa.array(ids)))
        return out

    def _align(self, chunks: pa.Array, as_one: bool = False) -> pa.Table:
        """For each chunk: whether both token lists spell it, its numbers of tokens, and its groups and links."""
        lists = self._tokens_of_all(chunks) if as_one else None
        spelt = np.ones(len(chunks), bool)
        if lists is None:
            lists = self._tokens_of_each(chunks)
            texts = [t.encode() for t in chunks.to_pylist()]
            for tokens, spelling in zip(lists, (self.bytes_a, self.bytes_b), strict=True):
                parts = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, spelling.take(tokens.flatten())), b"")
                spelt &= np.array([p == t for p, t in zip(parts.to_pylist(), texts, strict=True)], bool)
        sides = []
        for tokens, spelling in zip(lists, (self.bytes_a, self.bytes_b), strict=True):
            ids, chunk, offsets = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy(), tokens.offsets.to_numpy()
            _, sums = text_bytes(spelling.take(ids))
            ends = sums[1:] - sums[offsets][chunk]
            sides.append((pa.table({"chunk": chunk, "end": ends, "id": ids, "place": np.arange(len(ids))}), np.diff(offsets)))
        (a, n_a), (b, n_b) = sides
        both = a.join(b, ["chunk", "end"], join_type="inner", right_suffix="_b", use_threads=False)
        both = both.filter(pa.array(spelt).take(both["chunk"])).sort_by([("chunk", "ascending"), ("end", "ascending")])
        chunk = both["chunk"].to_numpy()
        texts_of_groups = pc.binary_join_element_wise(
            self._groups(a, both["place"].to_numpy(), spelt), self._groups(b, both["place_b"].to_numpy(), spelt), "|"
        )
        offsets = np.searchsorted(chunk, np.arange(len(chunks) + 1)).astype(np.int32)
        pairs = both["id"].to_numpy().astype(self.pair_type) * self.pair_type(self.n_pieces)
        pairs += both["id_b"].to_numpy().astype(self.pair_type)
        return pa.table(
            {
                "chunk": chunks,
                "spelt": spelt,
                "n_a": n_a.astype(np.int64),
                "n_b": n_b.astype(np.int64),
                "groups": pc.binary_join(pa.ListArray.from_arrays(offsets, texts_of_groups), ";"),
                "links": pa.ListArray.from_arrays(offsets, pa.array(pairs)),
            }
        )

    def _groups(self, tokens: pa.Table, last: np.ndarray, spelt: np.ndarray) -> pa.Array:
        """The ids of each group as text; ``last`` are the places of the groups' last tokens."""
        kept = spelt[tokens["chunk"].to_numpy()]
        places = np.cumsum(kept)  # places among the tokens of chunks that are spelt right
        ids = self.ids.take(tokens["id"].combine_chunks().filter(pa.array(kept)))
        offsets = np.concatenate(([0], places[last])).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), ",")

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """The columns of ``ALIGNED`` after doc_id, for texts that may be null."""
        spaced = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        data, bounds = text_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", spaced))
        is_cut = np.zeros(len(data), bool)
        is_cut[_chunk_starts(data)] = True
        is_cut[bounds[:-1][np.diff(bounds) > 0]] = True
        cuts = np.flatnonzero(is_cut)
        chunks = pa.StringArray.from_buffers(
            len(cuts), pa.py_buffer(np.append(cuts, len(data)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
        )
        coded = chunks.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.known["chunk"])
        new = coded.dictionary.filter(at.is_null())
        if len(new) + len(self.known) > MOST_CHUNKS:
            self._forget()
            new = coded.dictionary
        if len(new):
            # white space at the end of a text would run on into the next chunk
            ends_white = np.array([t[-1:].isspace() for t in new.to_pylist()], bool)
            parts = [self.known]
            for chosen in (ends_white, ~ends_white):
                some = new.filter(pa.array(chosen))
                for i in range(0, len(some), ENCODED_AT_ONCE):
                    parts.append(self._align(some.slice(i, ENCODED_AT_ONCE), as_one=chosen is not ends_white))
            self.known = pa.concat_tables(parts).combine_chunks()
            at = pc.index_in(coded.dictionary, value_set=self.known["chunk"])
        rows = at.to_numpy()[coded.indices.to_numpy()]
        first = np.searchsorted(cuts, bounds)  # each text's first chunk
        spelt = _sums(~self.known["spelt"].to_numpy()[rows], first) == 0
        kept = np.repeat(spelt, np.diff(first))
        rows, first = rows[kept], np.concatenate(([0], np.cumsum(np.diff(first) * spelt)))

        # chunked columns of one chunk; take keeps texts apart from the table
        groups, links = (self.known[c].combine_chunks().take(pa.array(rows)) for c in ("groups", "links"))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), groups), ";")
        has_tokens = np.diff(first) > 0
        digests = [hashlib.sha256(g.as_buffer()).hexdigest() if t else "" for g, t in zip(groups, has_tokens, strict=True)]
        ends = links.offsets.to_numpy()[first]
        pairs = memoryview(np.ascontiguousarray(links.flatten().to_numpy())).cast("B")
        width = np.dtype(self.pair_type).itemsize
        begin = ends[0] if len(ends) else 0
        return {
            "n_a": _sums(self.known["n_a"].to_numpy()[rows], first),
            "n_b": _sums(self.known["n_b"].to_numpy()[rows], first),
            "n_groups": np.diff(ends).astype(np.int64),  # no token is empty, so each group ends in one link
            "n_links": np.diff(ends).astype(np.int64),
            "groups_sha256": pa.array(digests, pa.string()),
            "links": pa.array(
                [pairs[(x - begin) * width : (y - begin) * width] for x, y in zip(ends[:-1], ends[1:], strict=True)], pa.binary()
            ),
        }


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Places of spaces between two characters that are no white space.

    The byte-level tokenizer cuts texts there before it merges, and no piece goes on after such a place. Where bytes might
    belong to white space outside ASCII, the text isn't cut.
    """
    if len(data) < 3:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    white = np.zeros(256, bool)
    white[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True
    may_begin_white, may_end_white = white.copy(), white.copy()
    may_begin_white[[0xC2, 0xE1, 0xE2, 0xE3]] = True
    may_end_white[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
    before_end = np.ones(256, bool)
    before_end[0x80:] = False
    before_end[[0x80, 0x81, 0x9A, 0xC2]] = True
    last = data[at - 1]
    is_white_before = may_end_white[last] & ((last < 0x80) | before_end[data[np.maximum(at - 2, 0)]])
    return at[~is_white_before & ~may_begin_white[data[at + 1]]]


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Align both tokenizers' tokens in each text of ``docs`` (doc_id, text), and count linked pairs over all texts.

    Two tokens are linked where they end at the same byte, and both end a group there. A pair's count is the number of
    its links in all texts. One row is returned for each document:

    * n_a, n_b, n_groups, n_links: its tokens, groups and links
    * n_best: links whose count is the highest among those of the same B token; count_sum: the sum of its links' counts
    * groups_sha256: SHA-256 of the ids of each group, such as ``12,7|5;9|11,3``

    A text that is null, empty, or not spelt byte for byte by both tokenizers has zeros and an empty groups_sha256. One
    token of a linked pair always ends with the other, so there are fewer pairs than bytes in both vocabularies. That
    bounds the table of counts that each task gets.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast((tokenizer_json, piece_model))
    sizes = Aligner(tokenizer_json, piece_model)
    kind, n_pieces = sizes.pair_type, sizes.n_pieces

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*content.value)  # not kept beyond the task, as it remembers many chunks
        for batch in _small(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **aligner.align(batch.column("text"))})
        del aligner
        hand_back_memory()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            pairs = pa.table({"pair": _pairs(batch.column("links"), kind).astype(np.int64)})
            found = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from found.select(["pair", "count_all"]).rename_columns(["pair", "n"]).to_batches()

    path = new_work_dir(spark, "alignment")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(align, ALIGNED).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    of_piece = Window.partitionBy(F.col("pair") % n_pieces)
    counts = counts.select("pair", "n", (F.col("n") == F.max("n").over(of_piece)).alias("is_best")).orderBy("pair")
    table = spark.sparkContext.broadcast([c.to_numpy() for c in counts.toArrow().columns])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, is_best = table.value
        for batch in _small(batches):
            found = _pairs(batch.column("links"), kind)
            at = np.searchsorted(pairs, found)
            first = np.concatenate(([0], np.cumsum(batch.column("n_links").to_numpy())))
            sums = {"n_best": _sums(is_best[at], first), "count_sum": _sums(n[at], first)}
            kept = {c: batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
            yield pa.RecordBatch.from_pydict({**kept, **sums, "groups_sha256": batch.column("groups_sha256")})

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.mapInArrow(judge, columns)


def _small(batches: Iterator[pa.RecordBatch], column: str = "links") -> Iterator[pa.RecordBatch]:
    """The same rows in batches with few bytes in ``column``, copied, so that none keeps the whole batch in memory."""
    for batch in released(batches):
        for first, last in row_ranges(batch.column(column)):
            yield batch.take(pa.array(np.arange(first, last)))
        del batch


def _pairs(links: pa.Array, kind: type) -> np.ndarray:
    """All pair numbers of a column of packed links."""
    data, _ = text_bytes(links.cast(pa.binary()))
    return np.frombuffer(data.tobytes(), kind)


def align_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    pieces: str = "piece_bpe_32k.model",
    folder: str | None = None,
) -> DataFrame:
    """Align both tokenizers over all documents. Their files lie in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, tokenizer), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(os.path.join(folder, pieces), "rb") as file:
        piece_model = file.read()
    return align_tokens(read_named(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_json, piece_model)
