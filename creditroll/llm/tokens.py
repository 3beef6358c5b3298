"""Encode text as token ids using a Hugging Face `tokenizers` definition file."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer, models, pre_tokenizers

from creditroll.llm.arrow_tasks import BytesCache, apply_arrow_udf, get_worker_resource
from creditroll.llm.pretokens import encode_by_chunks, resolve_vocabulary_path
from creditroll.llm.tables import text_or_empty
from creditroll.llm.text_arrays import (
    lengths_to_offsets,
    to_flat_bytes,
    from_flat_bytes,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
# Appended to each document in records and packed sequences.
EOS_TOKEN_ID = 0


class TextEncoder:
    """Encodes texts without truncating them or adding special tokens.

    Special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(self, definition: bytes):
        tokenizer = self._tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._token_bytes = (
            _token_bytes(tokenizer) if _is_plain_byte_level(tokenizer) else None
        )
        self._packed_ids = None if self._token_bytes is None else BytesCache(self._pack)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        if self._packed_ids:
            return encode_by_chunks(texts, self._packed_ids)
        return pa.array(self._encode(texts.to_pylist()), pa.list_(pa.int32()))

    def _encode(self, texts: list[str], batch_size: int = 1024) -> Iterator[list[int]]:
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _pack(self, chunks: pa.Array, batch_size: int = 256) -> pa.Array:
        """Return each chunk's token ids as a packed binary value.

        Each batch is encoded as one pre-tokenized input, and the ids are then split back into
        chunks using the tokens' byte lengths.
        """
        words = chunks.to_numpy(False).tolist()
        id_batches = []
        for start in range(0, len(words), batch_size):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words[start : start + batch_size]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            to_flat_bytes(chunks)[1]
        )
        return from_flat_bytes(ids, ids.itemsize * offsets, pa.large_binary())


def read_tokenizer_definition(tokenizer_file: str | None) -> bytes:
    """Read a tokenizer file as bytes so it can be serialised with the tasks that need it."""
    return Path(tokenizer_file or resolve_vocabulary_path(TOKENIZER_FILE)).read_bytes()


def get_cached_encoder(definition: bytes) -> TextEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return get_worker_resource(definition, lambda: TextEncoder(definition))


def encode_text(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """Return the token ids of the full text, or an empty array for null text."""
    definition = read_tokenizer_definition(tokenizer_file)
    return apply_arrow_udf(
        lambda texts: get_cached_encoder(definition).encode_all(texts),
        "array<int>",
        text_or_empty(text),
    )


def count_text_tokens(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """Return the token count of the full text, or 0 for null text."""
    definition = read_tokenizer_definition(tokenizer_file)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return (
            get_cached_encoder(definition)
            .encode_all(texts)
            .value_lengths()
            .cast(pa.int64())
        )

    return apply_arrow_udf(count_tokens, "bigint", text_or_empty(text))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the byte-level pre-tokenizer is the only preprocessing step before merges."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths by token id, or None unless tokens always concatenate to the input."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    if (
        not isinstance(model, models.BPE)
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
        or not vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    ):
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths
