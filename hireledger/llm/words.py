"""Vectorized tokenization of text batches into flat arrays, with no Python object per word."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from hireledger.llm.arrays import lengths_to_offsets, splitmix64

# First letters of Unicode general categories.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

_SEPARATOR_CODE = 1
_HASH_BASE = 0xD1342543DE82EF95


class Words:
    """Case-insensitive tokens of UTF-8 texts: maximal runs of characters in the given Unicode `categories`.

    All texts are concatenated into one code point array, with every other character mapped to one separator code.
    Word i spans `starts[i]` to `ends[i]` in that array, text t begins at `origins[t]`, and its word indices run from
    `offsets[t]` to `offsets[t + 1]`. Invalid UTF-8 bytes are treated as separators.
    """

    def __init__(self, texts: Sequence[bytes], categories: str = LETTERS_AND_DIGITS):
        decoded = [text.decode(errors="replace") for text in texts]
        folded = _casefold_codes(
            np.frombuffer(f" {' '.join(decoded)} ".encode("utf-32-le"), "<u4"),
            categories,
        )
        is_word_char = folded != _SEPARATOR_CODE
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.origins = lengths_to_offsets([len(text) + 1 for text in decoded]) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)
        self._codes = folded

        # Prefix sums of a polynomial hash give the hash of any span with one subtraction.
        self._powers = np.full(len(folded), _HASH_BASE, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.multiply(folded, self._powers, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = np.uint64(pow(_HASH_BASE, -len(folded), 2**64))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def characters(self, text_mask: np.ndarray) -> np.ndarray:
        """Return the lowercase code points of all words in the texts selected by `text_mask`."""
        codes = self._codes[self.origins[0] :][
            np.repeat(text_mask, np.diff(self.origins))
        ]
        return codes[codes != _SEPARATOR_CODE]

    def having_any(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of the words that contain any of the given lowercase code points."""
        is_target = np.isin(np.arange(self._codes.max() + 1), code_points)
        return np.logical_or.reduceat(is_target.take(self._codes), self.starts)

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary ID and, for each ID, the index of one occurrence."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy()
        example_indices = np.empty(len(encoded.dictionary), np.int64)
        example_indices[vocab_ids] = np.arange(len(vocab_ids))
        return vocab_ids, example_indices

    def span_hashes(
        self, starts: np.ndarray, ends: np.ndarray, salt: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash per span that depends only on its characters and the salt."""
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return splitmix64(shifted * self._unshift, salt)


def _casefold_codes(codes: np.ndarray, categories: str) -> np.ndarray:
    lookup = np.zeros(codes.max() + 1, np.uint32)
    lookup[codes] = _SEPARATOR_CODE
    for code in np.flatnonzero(lookup).tolist():
        if unicodedata.category(chr(code))[0] in categories:
            lookup[code] = ord(chr(code).lower()[0])
    return lookup.take(codes)
