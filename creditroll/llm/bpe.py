"""Encode, decode and edit text columns with a byte-level BPE rank file.

The rank file is read on the driver and shipped in the task closure. All functions are row-wise and
need no shuffle, so duplicate rows and other columns do not affect the result.
"""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.llm.arrow_tasks import apply_arrow_udf, get_worker_resource
from creditroll.llm.prefix_codec import PrefixCodec
from creditroll.llm.pretokens import resolve_vocabulary_path
from creditroll.llm.tables import read_documents, text_or_empty, with_struct_fields

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_TEXT_LENGTH_BOUND = 2**31


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of both results.

    Null or empty text has no tokens. `is_lossless` is true if the decoded bytes match the input.
    """
    documents_df = read_documents(spark, data_dir)
    encoded_df = with_struct_fields(documents_df, round_trip("text", rank_file))
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text_or_empty().cast("binary")).alias("is_lossless"),
    )


def encode(text: Column | str, rank_file: str | None = None) -> Column:
    """Encode text of any length to token IDs, without special tokens. Null is treated as empty."""
    return _apply_codec(
        PrefixCodec.encode_all, "array<int>", text_or_empty(text), rank_file
    )


def decode(ids: Column | str, rank_file: str | None = None) -> Column:
    """Decode token IDs to bytes, which may contain partial characters. Null is treated as empty.

    An out-of-vocabulary ID fails the job, since it means the wrong rank file is in use.
    """
    return _apply_codec(PrefixCodec.decode_all, "binary", ids, rank_file)


def round_trip(text: Column | str, rank_file: str | None = None) -> Column:
    """Encode and decode text in one pass, returning a struct of `ids` and `decoded` bytes."""
    return_type = "struct<ids: array<int>, decoded: binary>"
    return _apply_codec(_round_trip, return_type, text_or_empty(text), rank_file)


def edit(
    ids: Column | str,
    start: Column | str,
    end: Column | str,
    replacement: Column | str,
    rank_file: str | None = None,
) -> Column:
    """Replace the code points in [`start`, `end`) of an encoded text and return the new token IDs.

    The result matches a full re-encode, but only the words at the edit are re-encoded. A null or
    too-large position means the end of the text; null `ids` or `replacement` is treated as empty.
    """
    change = F.struct(
        F.coalesce(ids, F.array()).alias("ids"),
        F.coalesce(start, F.lit(_TEXT_LENGTH_BOUND)).alias("start"),
        F.coalesce(end, F.lit(_TEXT_LENGTH_BOUND)).alias("end"),
        text_or_empty(replacement).alias("replacement"),
    )
    return _apply_codec(_apply_edits, "array<int>", change, rank_file)


def append(
    ids: Column | str, text: Column | str, rank_file: str | None = None
) -> Column:
    """Append `text` to an encoded text and return the new token IDs."""
    return edit(ids, F.lit(None), F.lit(None), text, rank_file)


def _apply_codec(
    func: Callable[[PrefixCodec, pa.Array], pa.Array],
    kind: str,
    column: Column | str,
    rank_file: str | None,
) -> Column:
    ranks = Path(rank_file or resolve_vocabulary_path(RANK_FILE)).read_bytes()
    return apply_arrow_udf(lambda values: func(_codec(ranks), values), kind, column)


def _codec(ranks: bytes) -> PrefixCodec:
    """Return the worker process's codec, reused across tasks so that they share its cache."""
    return get_worker_resource(ranks, lambda: PrefixCodec(ranks))


def _round_trip(codec: PrefixCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode_all(texts)
    return pa.StructArray.from_arrays([ids, codec.decode_all(ids)], ["ids", "decoded"])


def _apply_edits(codec: PrefixCodec, changes: pa.Array) -> pa.Array:
    return pa.array(
        [codec.edit(**change) for change in changes.to_pylist()], pa.list_(pa.int32())
    )
