"""Split and dictionary-encode Arrow text arrays so Python processes each distinct piece once."""

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces.

    Text `i` consists of the values of `distinct` at indices `ids[bounds[i]:bounds[i + 1]]`.
    """

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each piece's parent text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> Pieces:
    """Split texts into words on ASCII whitespace, dropping empty strings."""
    piece_lists = pc.ascii_split_whitespace(texts)
    pieces = piece_lists.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    return Pieces.of(
        pieces.filter(is_word),
        lengths_to_offsets(is_word)[piece_lists.offsets.to_numpy()],
    )


def split_at_offsets(
    data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
) -> Pieces:
    """Split the output of `to_flat_bytes` at the given byte offsets, preserving every byte."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return Pieces.of(
        from_flat_bytes(data, piece_offsets),
        np.searchsorted(piece_offsets, text_offsets),
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets; the inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def concat_by_ids(
    values: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the `values` indexed by each segment of `ids`, in `to_flat_bytes` format."""
    data, value_offsets = to_flat_bytes(values.take(ids))
    return data, value_offsets[offsets]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def is_letter(character: str) -> bool:
    """Return whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


@cache
def character_table(test: Callable[[str], bool]) -> np.ndarray:
    """Build a lookup table, indexed by code point, for a predicate such as `str.isalpha`."""
    return np.fromiter(map(test, map(chr, range(sys.maxunicode + 1))), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first occurrence, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes_of(values: pa.Array) -> np.ndarray:
    """Hash each string or binary to 32 bits by summing a random value per (position, byte) pair."""
    data, offsets = to_flat_bytes(values)
    # Positions wrap modulo 256 so that a position and a byte form a 16-bit lookup index.
    positions = np.arange(len(data), dtype=np.uint16)
    positions -= np.repeat(offsets[:-1].astype(np.uint16), np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(
        _random_numbers()[positions << 8 | data], dtype=np.uint32, out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[offsets])


@cache
def _random_numbers() -> np.ndarray:
    return splitmix64(np.arange(1, 2**16 + 1, dtype=np.uint64)).astype(np.uint32)
