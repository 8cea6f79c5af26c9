"""Tokenize batches of texts and compute 64-bit hashes of words and n-grams.

An *alphabet* is a lookup table that maps every code point to its normalized form. Characters that
map to a space act as word separators.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

SPACE = ord(" ")

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_PASS = 8192


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def ascii_alphabet() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and lowercases A to Z."""
    alphabet = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    alphabet[ord("\t") : ord("\r") + 1] = SPACE
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    return alphabet


@cache
def letter_alphabet() -> np.ndarray:
    """Return an alphabet whose words are lowercased runs of Unicode letters, marks and digits."""
    alphabet = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code_point in range(0x40000):  # Higher Unicode planes contain no letters.
        if unicodedata.category(chr(code_point))[0] in "LMN":
            alphabet[code_point] = ord(chr(code_point).lower()[0])
    return alphabet


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.view(np.uint64) + _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial hash of every complete n-gram of `length` words."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, length):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + count]
    return combined


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Text i spans `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hash_list(self) -> list[int]:
        """The hashes as a list, which is faster to iterate over than an array."""
        return self.hashes.tolist()

    def by_text(self) -> Iterator["Words"]:
        """Yield a separate `Words` for each text."""
        for start, end in pairwise(self.bounds.tolist()):
            span = slice(start, end)
            bounds = np.array([0, end - start])
            yield Words(self.hashes[span], self.starts[span], self.ends[span], bounds)

    def numbers(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.hashes)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )


def _word_hashes(letters: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Sum a pseudorandom term per (letter, position) in each word, avoiding systematic collisions."""
    letters = letters[starts[0] : end]
    starts = starts - starts[0]
    positions = np.arange(len(letters)) - np.repeat(
        starts, np.diff(starts, append=len(letters))
    )
    terms = splitmix64(positions << 21 | letters)
    terms *= letters != SPACE
    return splitmix64(np.add.reduceat(terms, starts))


def split_words(texts: Sequence[str], alphabet: np.ndarray) -> Words:
    """Tokenize texts into hashed words, with code point offsets relative to each text's start."""
    letters = alphabet.take(code_points(" ".join(["", *texts, ""])))
    word_boundaries = np.flatnonzero(np.diff(letters != SPACE)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _WORDS_PER_PASS):
        chunk = slice(chunk_start, chunk_start + _WORDS_PER_PASS)
        hashes[chunk] = _word_hashes(letters, starts[chunk], ends[chunk][-1])
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(hashes, starts - base_offsets, ends - base_offsets, bounds)


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
