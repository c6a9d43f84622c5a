"""Vectorised word tokenization for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tabletrend.llm.arrays import lengths_to_bounds

_SPACE_BYTE = ord(" ")


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Translation tables that define the tokenization: any byte mapped to a space is a word separator.
VERBATIM_TABLE = _make_separator_table(b"\t\n\v\f\r")
LOWERCASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = _make_separator_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds each word followed by one space. Word ``i`` starts at byte offset ``starts[i]``, and text ``t``
    contains the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> TokenizedTexts:
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE_BYTE
        raw_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        normalized = data[1:][in_word[1:] | in_word[:-1]]
        starts = np.concatenate(([0], np.flatnonzero(normalized == _SPACE_BYTE) + 1))
        return cls(
            normalized.tobytes(),
            starts,
            np.searchsorted(
                raw_starts, lengths_to_bounds([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def phrases(self, first: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the words in each non-empty range [first, stop), joined by single spaces."""
        data = self.data
        return [
            data[start:end]
            for start, end in zip(
                self.starts[first].tolist(), (self.starts[stop] - 1).tolist()
            )
        ]

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary. Entries keep their trailing space."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts) - 1, buffers
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_ids, vocabulary = self.encoded()
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(vocabulary))[word_ids]
