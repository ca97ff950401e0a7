"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Python workers get texts as Arrow arrays, whose UTF-8 bytes lie in one buffer. Splitting that buffer and
hashing its words with array operations takes a few nanoseconds a byte, where a string per word takes far
longer. A-Z are lower-cased; other letters stay as they are.

A word's hash is a polynomial over random 64-bit codes of its bytes. Two different words of a corpus with
n distinct words share a hash with a probability of about n * n / 2**65.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

Batch = TypeVar("Batch")
#: The C library's function that hands back freed memory, where it has one.
TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
#: Bytes handled at once, so that the arrays stay in the processor's cache.
SLAB = 1 << 18
#: Bytes of text whose words are held at once.
PART = 2 << 20
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())
IS_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])


class Words(NamedTuple):
    """``hashes[offsets[i]:offsets[i + 1]]`` are the words of text i; ``begins`` and ``ends`` are their byte positions in ``data``."""

    hashes: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the positions where they begin, plus the end. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_ranges(texts: pa.Array, size: int = PART) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``size`` bytes of text, or one longer text, so that arrays over their words stay small."""
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield start, stop
        start = stop


def hand_back_memory() -> None:
    """Give freed memory back to the system, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if TRIM is not None:
        TRIM(0)


def released(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The same batches. What was freed since the last one goes back to the system before the next one is read."""
    for batch in batches:
        yield batch
        del batch
        hand_back_memory()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _byte_codes(separators: bytes) -> np.ndarray:
    """A random odd code for each byte; 0 for separators; capital and small ASCII letters share theirs."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64, to the powers 0 to n - 1."""
    powers = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    powers[:, 0] = 1
    return tuple(np.multiply.accumulate(powers, axis=1))


def _slabs(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about SLAB bytes that never cut a word."""
    start, total = 0, len(data)
    while start < total:
        stop = min(start + SLAB, total)
        if stop < total:
            text_start = bounds[np.searchsorted(bounds, stop, "right") - 1]
            if text_start > start:
                stop = int(text_start)
            elif len(gaps := np.flatnonzero(~is_word[start:stop])):
                stop = start + int(gaps[-1]) + 1
            else:  # a word longer than a slab
                end = int(bounds[np.searchsorted(bounds, start, "right")])
                gaps = np.flatnonzero(~is_word[stop:end])
                stop = stop + int(gaps[0]) + 1 if len(gaps) else end
        yield start, stop
        start = stop


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE, cut_before: bytes = b"") -> Words:
    """Hash the words of each text: its longest runs of bytes that are no separators.

    Words are also cut between a letter of A-Z and a byte of ``cut_before``.
    """
    data, bounds = text_bytes(texts)
    codes = _byte_codes(separators)
    is_word = (codes != 0)[data]
    first, last = is_word.copy(), is_word.copy()
    if len(data):
        first[1:] &= ~is_word[:-1]
        last[:-1] &= ~is_word[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        first[edges] = is_word[edges]
        last[edges - 1] = is_word[edges - 1]
    if cut_before:
        is_cut = np.zeros(256, bool)
        is_cut[list(cut_before)] = True
        cuts = np.flatnonzero(IS_LETTER[data[:-1]] & is_cut[data[1:]] & is_word[1:]) + 1
        first[cuts] = last[cuts - 1] = True
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(begins), np.uint64)
    for start, stop in _slabs(data, bounds, is_word):
        a, b = np.searchsorted(begins, (start, stop))
        if a == b:
            continue
        power, inverse = _powers(max(SLAB, 1 << (stop - start).bit_length()))
        sums = np.zeros(stop - start + 1, np.uint64)
        np.cumsum(codes[data[start:stop]] * power[: stop - start], out=sums[1:])
        at = begins[a:b] - start
        hashes[a:b] = mixed((sums[ends[a:b] - start] - sums[at]) * inverse[at])
    return Words(hashes, np.searchsorted(begins, bounds), begins, ends, data)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of one text, sorted. Fewer words make one shingle, no words none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(BASE)
        out += words[k : k + n]
    return np.unique(mixed(out))
