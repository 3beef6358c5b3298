"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from creditroll.llm import bpe
from creditroll.llm.prefix_codec import PrefixCodec, PrefixTable
from creditroll.llm.pretokens import SPLIT_PATTERN, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    table,
)
from tests.support import collect_sorted_rows, get_test_data_dir, read_table_rows

FRAGMENTS = [
    *" \n\t\r'sdlv.,!1é日🎬\u00a0\u2003\x85\x1c",
    "the",
    "ing",
    "'ll",
    "  ",
    "\n\n",
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
thorough_settings = settings(max_examples=500, deadline=None, database=None)


@pytest.fixture(scope="module")
def codec():
    return PrefixCodec(Path(resolve_vocabulary_path(bpe.RANK_FILE)).read_bytes())


@pytest.fixture(scope="module")
def expected(codec):
    return build_tiktoken_encoder(codec, SPLIT_PATTERN)


def build_tiktoken_encoder(codec, pattern):
    options = {"pat_str": pattern, "mergeable_ranks": codec.ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@thorough_settings
@given(batch=st.lists(text_strategy, min_size=1, max_size=4))
def test_batch_encoding_matches_tiktoken_and_round_trips(codec, expected, batch):
    ids = codec.encode_all(pa.array(batch))
    assert ids.to_pylist() == list(map(expected, batch))
    assert codec.decode_all(ids).to_pylist() == [text.encode() for text in batch]


@thorough_settings
@given(before=text_strategy, old=text_strategy, new=text_strategy, after=text_strategy)
def test_incremental_edit_matches_full_encoding(
    codec, expected, before, old, new, after
):
    edited_ids = codec.edit(
        expected(before + old + after), len(before), len(before + old), new
    )
    assert edited_ids == expected(before + new + after)


def test_prefix_table_encodes_every_prefix_after_appends(codec):
    text = "unbelievablyinternationalaaaaaaaa" * 4
    encode_unsplit = build_tiktoken_encoder(codec, "(?s).+")
    prefix_table = PrefixTable(codec)
    for start in range(0, len(text), 7):
        prefix_table.append(text[start : start + 7].encode())
    assert all(
        prefix_table.ids(length) == encode_unsplit(text[:length])
        for length in range(len(text) + 1)
    )


def test_edit_in_long_pretoken_reencodes_only_nearby_bytes(codec):
    rng = Random(1)
    encode_unsplit = build_tiktoken_encoder(codec, "(?s).+")
    text = "".join(rng.choices("etaoinshr", k=5_000))
    prefix_table = PrefixTable(codec, text.encode())
    for start in (0, 1_234, 4_990):
        assert prefix_table.replace(start, start + 5, b"xyz") < 4 * codec.longest
        text = f"{text[:start]}xyz{text[start + 5 :]}"
        assert prefix_table.ids() == encode_unsplit(text)


def test_supports_ranks_out_of_merge_order():
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"abc",
        b"bc",
        b"ab",
        b"cab",
        b"aaaa",
    ]
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    codec = PrefixCodec(b"\n".join(lines))
    rng = Random(2)
    reference_encode = build_tiktoken_encoder(codec, SPLIT_PATTERN)
    samples = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(500)]
    assert list(map(codec.encode, samples)) == list(map(reference_encode, samples))
    with pytest.raises(ValueError, match="no id 999"):
        codec.decode_all(pa.array([[999]]))


def test_column_functions_round_trip_edge_case_and_long_texts(spark, expected):
    input_texts = [*EDGE_CASE_TEXTS, "ab" * 20_000, "many words " * 400_000]
    encoded = create_documents_df(spark, input_texts).withColumn(
        "ids", bpe.encode("text")
    )
    rows = encoded.withColumn("decoded", bpe.decode("ids")).toArrow().sort_by("doc_id")
    assert rows["ids"].to_pylist() == [expected(text or "") for text in input_texts]
    assert rows["decoded"].to_pylist() == [
        (text or "").encode() for text in input_texts
    ]
    assert create_documents_df(spark, []).select(bpe.round_trip("text")).collect() == []


def test_column_functions_edit_and_append_tokens(spark, expected):
    rows = [(1, expected("año viejo walk"), 4, 9, "nuevo"), (2, None, None, None, None)]
    edits = table(
        spark, "doc_id long, ids array<int>, start int, end int, new string", rows
    )
    edited = edits.withColumn("ids", bpe.edit("ids", "start", "end", "new"))
    appended = edited.withColumn("ids", bpe.append("ids", "new"))
    assert collect_by_doc_id(appended, "ids") == {
        1: expected("año nuevo walknuevo"),
        2: [],
    }


def test_sample_document_digests_match_reference(spark, expected):
    def build_expected_row(row):
        ids = expected(row["text"])
        ids_digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        text_digest = hashlib.sha256(row["text"].encode()).hexdigest()
        return row["doc_id"], len(ids), ids_digest, text_digest, True

    data_dir = get_test_data_dir("sf0.001")
    expected_rows = set(map(build_expected_row, read_table_rows(data_dir, "documents")))
    assert (
        set(collect_sorted_rows(bpe.bpe_round_trip(spark, data_dir))) == expected_rows
    )
