"""Binary format for token records. All integers are little-endian.

A `.records` file is a sequence of frames:

    uint64 payload length | uint32 length checksum | payload | uint32 payload checksum

Each payload holds one token sequence:

    int64 doc_id | uint8 1 if doc_id is not null | uint8 bytes per id, 2 or 4 | unsigned token ids

Checksums are CRC-32, masked so they stay reliable for data that embeds its own CRC. The sidecar
`.index` file stores a uint64 offset and a uint64 size for each frame.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

INDEX_ENTRY = np.dtype([("offset", "<u8"), ("size", "<u8")])

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_SEQUENCE_HEADER = struct.Struct("<q?B")
# Added to a CRC after it has been rotated right by 15 bits.
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record or index file is corrupt or truncated."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    length_bytes = _LENGTH.pack(len(payload))
    return b"".join(
        (length_bytes, masked_checksum(length_bytes), payload, masked_checksum(payload))
    )


def read_payloads(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the payload of each remaining frame in the stream, verifying its checksums."""
    while header := stream.read(_LENGTH.size + _CHECKSUM.size):
        (length,) = _LENGTH.unpack(_verified(header, _LENGTH.size))
        yield _verified(stream.read(length + _CHECKSUM.size), length)


def select_id_dtype(max_id: int) -> np.dtype:
    """Return the narrowest supported dtype that can hold token ids up to `max_id`."""
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def serialise(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialise a token sequence to a payload. `ids` must use a dtype from `select_id_dtype`."""
    return (
        _SEQUENCE_HEADER.pack(doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )


def deserialise(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_doc_id, bytes_per_id = _SEQUENCE_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_SEQUENCE_HEADER.size)
    return doc_id if has_doc_id else None, ids


def _verified(buffer: bytes, length: int) -> bytes:
    data, checksum = buffer[:length], buffer[length:]
    if len(checksum) < _CHECKSUM.size:
        raise CorruptRecordError("A record is cut short")
    if checksum != masked_checksum(data):
        raise CorruptRecordError("A record does not match its checksum")
    return data
