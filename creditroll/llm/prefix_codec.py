"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of its own bytes (Berglund and van der Merwe, 2023). Exactly one of the tokens that end a
prefix is therefore compatible with the last token of the preceding prefix. A table of these last
tokens stores the encodings of all prefixes and stays valid when bytes are appended.
"""

import base64
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex

from creditroll.llm.arrow_tasks import BytesCache
from creditroll.llm.pretokens import (
    SPLIT_PATTERN,
    encode_by_chunks,
    find_pretoken_boundaries,
)
from creditroll.llm.text_arrays import (
    lengths_to_offsets,
    from_flat_bytes,
    concat_by_ids,
)

# Sentinel for the last token of the empty prefix.
_START = -1
_PAIR_CACHE_SIZE = 1 << 17


class PrefixCodec:
    """BPE encoder and decoder built from a rank file with one Base64 token and its id per line."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.longest = max(map(len, self.ranks))
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)
        tokens_by_id = map(self.tokens.get, range(max(self.tokens) + 1))
        self._spellings = pa.array(tokens_by_id, pa.large_binary())
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._packed_ids = BytesCache(self._pack)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. A pretoken found in the vocabulary maps directly to its id."""
        ids = []
        for match in self._split(text):
            pretoken = match.encode()
            ids += (
                [self.ranks[pretoken]]
                if pretoken in self.ranks
                else PrefixTable(self, pretoken).ids()
            )
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        return encode_by_chunks(texts, self._packed_ids)

    def decode_all(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. A null list decodes to empty bytes."""
        ids = sequences.flatten()
        if unknown_ids := set(ids.unique().to_pylist()) - self.tokens.keys():
            raise ValueError(f"The vocabulary has no id {unknown_ids.pop()}")
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = concat_by_ids(self._spellings, ids.to_numpy(), offsets)
        return from_flat_bytes(data, byte_offsets, pa.large_binary()).cast(pa.binary())

    def edit(
        self, ids: Sequence[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the token ids after replacing code points `start` to `end` of an encoded text.

        Only the chunk between the nearest unaffected pretoken boundaries is re-encoded.
        """
        token_bytes = [self.tokens[token] for token in ids]
        data = b"".join(token_bytes)
        text = data.decode()
        start = max(start, 0)
        start_byte, end_byte = (
            len(text[:offset].encode()) for offset in (start, max(start, end))
        )
        boundaries = find_pretoken_boundaries(np.frombuffer(data, np.uint8))
        left = boundaries[boundaries < start_byte - 1].max(initial=0)
        right = boundaries[boundaries > end_byte].min(initial=len(data))
        edited_chunk = (
            data[left:start_byte].decode() + replacement + data[end_byte:right].decode()
        )
        start_index, end_index = np.searchsorted(
            lengths_to_offsets(list(map(len, token_bytes))), [left, right]
        )
        return [*ids[:start_index], *self.encode(edited_chunk), *ids[end_index:]]

    def _pack(self, chunks: pa.Array) -> pa.Array:
        sequences = map(self.encode, chunks.to_numpy(False))
        return pa.array(
            [array("i", ids).tobytes() for ids in sequences], pa.large_binary()
        )

    def _may_follow(self, previous_id: int, current_id: int) -> bool:
        """Check whether applying BPE merges to the two tokens' bytes reproduces the same tokens."""
        expected = [
            self.tokens[token_id]
            for token_id in (previous_id, current_id)
            if token_id != _START
        ]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while merges := [
            (self.ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in self.ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected


class PrefixTable:
    """Table of the last token of every prefix of a byte string, built in linear time."""

    __slots__ = ("_codec", "_data", "_last")

    def __init__(self, codec: PrefixCodec, data: bytes = b""):
        self._codec = codec
        self._data = bytearray()
        self._last = [_START]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append bytes and add entries for the new prefixes. Existing entries never change."""
        last_tokens = self._last
        may_follow = self._codec.may_follow
        scan_start = max(len(self._data) - self._codec.longest, 0)
        self._data += data
        expected_end = len(last_tokens) - scan_start - 1
        for end, (token, size) in self._codec.endings.iter(
            self._data[scan_start:].decode("latin-1")
        ):
            if end == expected_end and may_follow(last_tokens[-size], token):
                last_tokens.append(token)
                expected_end += 1

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace bytes `start` to `end` with `data` and return the number of recomputed entries.

        An entry depends only on the entries within the maximum token length before it. Once that
        many entries after the edit match the old table, the rest of that table can be reused.
        """
        chunk_size = self._codec.longest
        old_data = self._data[end:]
        old_entries = self._last[end + 1 :]
        del self._data[start:], self._last[start + 1 :]
        self.append(data)
        offset = 0
        while offset < len(old_data):
            chunk = old_data[offset : offset + chunk_size]
            self.append(chunk)
            offset += len(chunk)
            if self._last[-len(chunk) :] == old_entries[offset - len(chunk) : offset]:
                break
        self._data += old_data[offset:]
        self._last += old_entries[offset:]
        return len(data) + offset

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the first `length` bytes, or of all bytes by default."""
        offset = len(self._data) if length is None else length
        ids = []
        while offset:
            ids.append(token := self._last[offset])
            offset -= len(self._codec.tokens[token])
        ids.reverse()
        return ids
