"""Tests for token records: parity with the tokenizers library and the binary file format."""

import io
import json
import struct
import zlib
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditroll.llm import record_format, records
from creditroll.llm.tokens import TextEncoder, read_tokenizer_definition
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_test_data_dir, read_table_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(Random(n), n) for n in range(40)),
    "long " * 100_000,
]


def reference_token_ids(texts, definition=None):
    tokenizer = Tokenizer.from_buffer(definition or read_tokenizer_definition(None))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture
def written(large_scale, tmp_path):
    shuffled = (
        create_documents_df(large_scale, TEXTS)
        .orderBy(F.hash("doc_id"))
        .withColumn("ids", F.lit(1))
    )
    records.write_records(shuffled, str(tmp_path))
    return str(tmp_path)


def test_frame_matches_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32

    payload = record_format.serialise(-7, np.array([1, 65_535], "<u2"))
    assert payload == struct.pack("<qBBHH", -7, 1, 2, 1, 65_535)
    length_checksum = masked_crc(struct.pack("<Q", 14))
    expected = struct.pack("<QI14sI", 14, length_checksum, payload, masked_crc(payload))
    assert record_format.frame(payload) == expected
    assert record_format.select_id_dtype(65_536) == np.dtype("<u4")


def test_detects_bit_flips_and_truncation():
    frame = record_format.frame(b"payload")
    flipped = [
        frame[:i] + bytes([frame[i] ^ 4]) + frame[i + 1 :] for i in range(len(frame))
    ]
    for corrupted in flipped + [frame[:i] for i in range(1, len(frame))]:
        with pytest.raises(record_format.CorruptRecordError):
            list(record_format.read_payloads(io.BytesIO(corrupted)))


def test_shards_contain_all_documents_in_order(large_scale, written, tmp_path):
    sequences = [[*ids, 0] for ids in reference_token_ids(TEXTS)]
    offsets = accumulate(map(len, sequences), initial=0)
    actual = sorted(map(tuple, records.read_records(large_scale, written).collect()))
    assert actual == list(zip(offsets, range(len(TEXTS)), sequences))

    shards = sorted(tmp_path.glob("*.records"))
    stream = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    doc_ids = [
        record_format.deserialise(payload)[0]
        for payload in record_format.read_payloads(stream)
    ]
    assert len(shards) > 1 and doc_ids == list(range(len(TEXTS)))


def test_shuffled_read_is_deterministic_per_seed(large_scale, written):
    epochs = [
        records.read_shuffled(large_scale, written, seed).collect()
        for seed in (1, 1, 2)
    ]
    assert epochs[0] == epochs[1] != epochs[2]
    expected = [(i, i, [*ids, 0]) for i, ids in enumerate(reference_token_ids(TEXTS))]
    assert sorted(map(tuple, epochs[2])) == expected


def test_ignores_orphaned_shards_but_fails_on_missing_records(
    large_scale, written, tmp_path
):
    shard = min(tmp_path.glob("*.records"))
    (tmp_path / "shard-000000-lost.records").write_bytes(shard.read_bytes()[:20])
    assert records.read_records(large_scale, written).count() == len(TEXTS)
    shard.write_bytes(b"")
    with pytest.raises(PythonException, match="CorruptRecordError"):
        records.read_records(large_scale, written).count()
    with pytest.raises(AnalysisException, match="already exists"):
        records.write_records(create_documents_df(large_scale, []), written)


@pytest.mark.parametrize("ids", [[], [5, None, 5, 5]])
def test_handles_empty_input_and_null_or_duplicate_ids(spark, tmp_path, ids):
    records.write_records(
        create_documents_df(spark, ["b", "c", "a", "a"][: len(ids)], ids), str(tmp_path)
    )
    actual = [
        row[1:] for row in sorted(records.read_records(spark, str(tmp_path)).collect())
    ]
    expected = zip(
        [None, 5, 5, 5], ([*tokens, 0] for tokens in reference_token_ids("caab"))
    )
    assert actual == list(expected)[: len(ids)]


def test_prefix_space_tokenizer_encodes_texts_without_splitting():
    config = json.loads(read_tokenizer_definition(None))
    config["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(config).encode()
    texts = EDGE_CASE_TEXTS[1:]
    encoded = TextEncoder(definition).encode_all(pa.array(texts))
    assert encoded.to_pylist() == reference_token_ids(texts, definition)


def test_uncached_words_are_tokenized_in_batches():
    encoder = TextEncoder(read_tokenizer_definition(None))
    inputs = []
    encode = encoder._tokenizer.encode_batch_fast
    encoder._tokenizer = SimpleNamespace(
        encode_batch_fast=lambda batch, **kwargs: inputs.extend(batch)
        or encode(batch, **kwargs)
    )
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(Random(1), 3_000)]
    assert encoder.encode_all(pa.array(texts)).to_pylist() == reference_token_ids(texts)
    assert len(inputs) < 20


def test_vocabulary_with_missing_bytes_matches_reference_ids():
    config = json.loads(read_tokenizer_definition(None))
    config["added_tokens"] = []
    config["model"] |= {"vocab": {"a": 0, "b": 1, "ab": 2}, "merges": [["a", "b"]]}
    definition = json.dumps(config).encode()
    texts = ["ab xyz ba", "c", "b ab"]
    encoded = TextEncoder(definition).encode_all(pa.array(texts))
    assert encoded.to_pylist() == reference_token_ids(texts, definition)


def test_supplied_document_checksums_match_reference(spark):
    rows = sorted(
        read_table_rows(get_test_data_dir("sf0.001"), "documents"),
        key=lambda row: row["doc_id"],
    )
    expected, offset = [], 0
    for row, ids in zip(rows, reference_token_ids([row["text"] for row in rows])):
        checksum = zlib.crc32(np.array([*ids, 0], "<u4").tobytes())
        expected.append((row["doc_id"], offset, len(ids) + 1, checksum))
        offset += len(ids) + 1
    assert (
        sorted(records.token_records(spark, get_test_data_dir("sf0.001")).collect())
        == expected
    )
