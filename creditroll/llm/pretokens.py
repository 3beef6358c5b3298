"""Pretokenization for byte-level tokenizers, and the chunked encoding it enables.

No match of the split pattern crosses a *pretoken boundary*, and text after a boundary does not affect
the matches before it. Encoding the chunks between boundaries separately therefore gives identical
token ids, and a repeated chunk, typically a word, only needs to be encoded once.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from creditroll.llm.text_arrays import split_at_offsets, to_flat_bytes, concat_by_ids

# Matches contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_WHITESPACE = np.isin(_BYTES, list(string.whitespace.encode()))
_IS_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
# Non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
_STARTS_VISIBLE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

# Byte-pair lookup tables, indexed by 256 * first byte + second byte.
_IS_BOUNDARY_BETWEEN = (
    np.outer(_IS_LETTER, (_BYTES < 128) & ~_IS_LETTER)
    | np.outer(_IS_VISIBLE, _IS_WHITESPACE)
).ravel()
_IS_BOUNDARY_BEFORE = np.outer(_BYTES == ord(" "), _STARTS_VISIBLE).ravel()


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def find_pretoken_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 offsets of boundaries detectable from one byte before and two bytes after."""
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary = _IS_BOUNDARY_BETWEEN[pairs]
    is_boundary[:-1] |= _IS_BOUNDARY_BEFORE[pairs[1:]]
    return np.flatnonzero(is_boundary) + 1


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return each text's token ids, using `encode` to map distinct chunks to packed 32-bit ids."""
    data, offsets = to_flat_bytes(texts)
    chunks = split_at_offsets(data, offsets, find_pretoken_boundaries(data))
    id_bytes, id_offsets = concat_by_ids(
        encode(chunks.distinct), chunks.ids, chunks.bounds
    )
    return pa.ListArray.from_arrays(
        pa.array(id_offsets // 4, pa.int32()), id_bytes.view(np.int32)
    )
