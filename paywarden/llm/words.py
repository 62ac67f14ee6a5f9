"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Every ASCII character except digits and lowercase letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a batch of texts. Text `n` is `codes[bounds[n] : bounds[n + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separators: bytes = WHITE_SPACE) -> "Words":
        """Tokenize UTF-8 texts on runs of `separators`, which must be ASCII and include the space character."""
        joined = b" ".join([b"", *texts, b""])
        word_mask = np.frombuffer(
            joined.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        word_boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        words = to_binary_array(
            joined.translate(None, separators), sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        text_offsets = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(words.dictionary, words.indices.to_numpy(), text_offsets)

    @classmethod
    def normalised(cls, texts: list[bytes]) -> "Words":
        """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
        return cls.of([text.lower() for text in texts], NOT_ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow `large_binary` array of the slices of `data` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of an Arrow `large_binary` array. The inverse of `to_binary_array`."""
    _, offsets, data = array.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(
        offsets, np.int64, len(array) + 1, 8 * array.offset
    )


class RangeHashes:
    """64-bit polynomial hashes of arbitrary ranges of a sequence, computed in constant time per range."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), self.BASE, np.uint64))
        self._sums = np.r_[np.uint64(0), np.cumsum(values * powers)]
        self._inverses = np.cumprod(
            np.full(len(values) + 1, pow(self.BASE, -1, 2**64), np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each range. Identical subsequences have the same hash regardless of position."""
        return ((self._sums[ends] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )
