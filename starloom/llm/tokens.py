"""Byte and word tokenization for batches of texts, plus word shingling."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.arrays import (
    counts_to_offsets,
    distinct,
    sliding_uint64_view,
    ngram_hashes,
    mix64,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class ByteTokens:
    """Concatenated texts as byte tokens. Text i spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b"".join(texts)
        self.bounds = counts_to_offsets(text_lengths(texts))

    def hashes(self) -> np.ndarray:
        """Return each token's byte value as its context-independent hash."""
        return np.frombuffer(self.data, np.uint8).astype(np.uint64)

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each token range."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    @staticmethod
    def select(text: bytes, slices: Iterable[slice]) -> tuple[int, bytes]:
        """Return the total token count and the concatenation of the selected slices."""
        return len(text), b"".join(text[token_slice] for token_slice in slices)


class WordTokens:
    """Concatenated texts as word tokens, with the same interface as ``ByteTokens``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_whitespace = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        self.edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts, self.ends = self.edges[::2], self.edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, counts_to_offsets(text_lengths(texts) + 1)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        chunks = sliding_uint64_view(self.data, "<")
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active_indices = np.flatnonzero(lengths > offset)
            chunk = (
                chunks[self.starts[active_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[active_indices] - offset, 8)]
            )
            hashes[active_indices] = mix64(hashes[active_indices] ^ chunk)
        long_indices = np.flatnonzero(lengths > _LONG_WORD_BYTES)
        hashes[long_indices] = [
            xxhash.xxh3_64_intdigest(word)
            for word in self.passages(long_indices, long_indices + 1)
        ]
        return hashes

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free ids, valid only within this block."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        )
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        return words.dictionary_encode().indices.to_numpy()

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each word range. Ranges must be non-empty."""
        byte_ranges = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return [self.data[start:end] for start, end in byte_ranges]

    @staticmethod
    def select(text: bytes, slices: Iterable[slice]) -> tuple[int, bytes]:
        """Return the total word count and the selected words joined by single spaces."""
        words = text.split()
        return len(words), b" ".join(
            chain.from_iterable(words[token_slice] for token_slice in slices)
        )


def text_lengths(texts: Sequence[bytes]) -> np.ndarray:
    """Return the length of each text in bytes."""
    return np.fromiter(map(len, texts), np.int64, len(texts))


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start offset of every ``width``-token window that fits within a single text."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def normalise_text(text: bytes) -> bytes:
    """Apply Unicode NFKC normalisation, lowercase, and replace ASCII punctuation with spaces."""
    normalised = unicodedata.normalize("NFKC", text.decode(errors="replace")).lower()
    return normalised.encode().translate(_PUNCTUATION)


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` consecutive words.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's ``shingles``, in ascending order."""
    words = WordTokens(texts)
    word_hashes = words.hashes()
    window_hashes = ngram_hashes(word_hashes, width)
    return [
        (
            distinct(window_hashes[start : end - width + 1])
            if end - start >= width
            else ngram_hashes(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]
