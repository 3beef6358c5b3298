"""Write a corpus as length-delimited token records, and read them sequentially or shuffled.

Each task streams one range partition into a shard: a `.records` file and its `.index`. Every task
attempt writes under a unique file name, and Spark commits the `manifest` table that lists the
shards, so readers never see output from failed or speculative attempts. Executors access the
folder through `pyarrow.fs`, so it can be on a shared mount, HDFS or an object store.
"""

import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditroll.llm import record_format
from creditroll.llm.arrow_tasks import SLICE_BYTES, in_slices, ship_library
from creditroll.llm.record_format import INDEX_ENTRY, CorruptRecordError
from creditroll.llm.tables import read_documents, text_or_empty
from creditroll.llm.text_arrays import lengths_to_offsets
from creditroll.llm.tokens import (
    EOS_TOKEN_ID,
    get_cached_encoder,
    read_tokenizer_definition,
)
from creditroll.runtime.scratch import resolve_output_dir
from creditroll.runtime.sizing import get_shuffle_partitions

_MANIFEST_SCHEMA = "shard bigint, name string, n_records bigint, n_tokens bigint"
_INDEX_SCHEMA = "record_no bigint, name string, offset bigint, size bigint"

# (position, doc_id, token ids), where position is a token offset or a record number.
_Record = tuple[int, int | None, np.ndarray]


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and summarise each record.

    `start` is the document's global token offset, `n_tokens` its token count including EOS, and
    `ids_crc32` the CRC-32 of its token ids encoded as little-endian 32-bit integers.
    """
    folder = resolve_output_dir(spark, output_dir)
    write_records(read_documents(spark, data_dir), folder, tokenizer_file)
    return read_records(spark, folder, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def write_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> None:
    """Write one record per row (all token ids followed by `end_id`) in ascending doc_id order.

    Null or empty text produces only `end_id`. Null doc_ids sort first, duplicate doc_ids are all
    kept and ordered by text, and other columns are ignored. Empty input produces no shards.
    Fails if the folder already contains records.
    """
    ship_library(documents.sparkSession)
    write_partition = partial(
        _write_shard, folder, read_tokenizer_definition(tokenizer_file), end_id
    )
    (
        documents.select("doc_id", text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )


def read_records(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Scan all shards and return each record's `start` (global token offset), `doc_id` and `ids`.

    `ids` is an array or, if `packed`, a binary value of little-endian 32-bit integers. A corrupt or
    truncated file fails the job.
    """
    scan_partition = partial(_scan_shards, folder, packed)
    return _read_manifest(spark, folder).mapInArrow(
        scan_partition, _records_schema("start", packed)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's zero-based `record_no`, shard `name`, byte `offset` and `size`."""
    return _read_manifest(spark, folder).mapInArrow(
        partial(_scan_indexes, folder), _INDEX_SCHEMA
    )


def fetch_records(index_df: DataFrame, folder: str, packed: bool = False) -> DataFrame:
    """Fetch the records for the given `read_index` rows by random access, preserving row order."""
    fetch_partition = partial(_fetch, folder, packed)
    return index_df.mapInArrow(fetch_partition, _records_schema("record_no", packed))


def read_shuffled(
    spark: SparkSession, folder: str, seed: int, packed: bool = False
) -> DataFrame:
    """Read all records in a random order determined by `seed`. Only the index is shuffled."""
    sort_key = F.xxhash64(F.lit(seed), "record_no")
    return fetch_records(read_index(spark, folder).orderBy(sort_key), folder, packed)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest (one row per shard) and add each shard's record and token offsets."""
    ship_library(spark)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    cumulative_window = Window.orderBy("shard")
    offsets_df = manifest.withColumns(
        {
            "first_record": F.sum("n_records").over(cumulative_window)
            - F.col("n_records"),
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
        }
    )
    return offsets_df.repartition(get_shuffle_partitions(offsets_df))


def _write_shard(
    folder: str, definition: bytes, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = chain.from_iterable(map(in_slices, batches))
    if (first_slice := next(slices, None)) is None:
        return
    encoder = get_cached_encoder(definition)
    id_dtype = record_format.select_id_dtype(max(encoder.vocabulary_size - 1, end_id))
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid4().hex[:12]}"
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    n_records = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}/{name}.records") as records_file,
        fs.open_output_stream(f"{path}/{name}.index") as index_file,
    ):
        for batch in chain([first_slice], slices):
            sequences = encoder.encode_all(batch["text"])
            end_offsets = sequences.offsets.to_numpy()[1:]
            ids = np.insert(sequences.values.to_numpy(), end_offsets, end_id).astype(
                id_dtype
            )
            sequences_with_eos = np.split(
                ids, end_offsets[:-1] + np.arange(1, len(end_offsets))
            )
            payloads = map(
                record_format.serialise, batch["doc_id"].to_pylist(), sequences_with_eos
            )
            _append_frames(records_file, index_file, payloads)
            n_records += len(batch)
            n_tokens += len(ids)
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard_id,
                "name": name,
                "n_records": n_records,
                "n_tokens": n_tokens,
            }
        ]
    )


def _append_frames(
    records_file: pa.NativeFile, index_file: pa.NativeFile, payloads: Iterable[bytes]
) -> None:
    frames = list(map(record_format.frame, payloads))
    sizes = list(map(len, frames))
    entries = np.empty(len(frames), INDEX_ENTRY)
    entries["size"], entries["offset"] = (
        sizes,
        records_file.tell() + lengths_to_offsets(sizes)[:-1],
    )
    records_file.write(b"".join(frames))
    index_file.write(entries.tobytes())


def _scan_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _rows(batches):
        yield from _to_record_batches(_scan_shard(folder, shard), "start", packed)


def _scan_shard(folder: str, shard: dict) -> Iterator[_Record]:
    fs, path = FileSystem.from_uri(f"{folder}/{shard['name']}.records")
    token_offset = shard["first_token"]
    with fs.open_input_stream(path, buffer_size=1 << 20) as stream:
        for doc_id, ids in map(
            record_format.deserialise, record_format.read_payloads(stream)
        ):
            yield token_offset, doc_id, ids
            token_offset += len(ids)
    if token_offset != shard["first_token"] + shard["n_tokens"]:
        raise CorruptRecordError(
            f"{path} does not hold the tokens that the manifest counts"
        )


def _scan_indexes(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _rows(batches):
        fs, path = FileSystem.from_uri(f"{folder}/{shard['name']}.index")
        record_no = shard["first_record"]
        with fs.open_input_stream(path) as stream:
            while chunk := stream.read(INDEX_ENTRY.itemsize << 16):
                entries = np.frombuffer(chunk, INDEX_ENTRY)
                yield pa.record_batch(
                    {
                        "record_no": record_no + np.arange(len(entries)),
                        "name": pa.repeat(shard["name"], len(entries)),
                        **{
                            field: entries[field].astype(np.int64)
                            for field in INDEX_ENTRY.names
                        },
                    }
                )
                record_no += len(entries)
        if record_no != shard["first_record"] + shard["n_records"]:
            raise CorruptRecordError(
                f"{path} does not list the records that the manifest counts"
            )


def _fetch(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)

    def iter_records() -> Iterator[_Record]:
        for name, entries in groupby(_rows(batches), key=lambda entry: entry["name"]):
            with fs.open_input_file(f"{path}/{name}.records") as records_file:
                for entry in entries:
                    frame = io.BytesIO(
                        records_file.read_at(entry["size"], entry["offset"])
                    )
                    if (
                        payload := next(record_format.read_payloads(frame), None)
                    ) is None:
                        raise CorruptRecordError(
                            f"{name} ends before a record of its index"
                        )
                    yield entry["record_no"], *record_format.deserialise(payload)

    return _to_record_batches(iter_records(), "record_no", packed)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _records_schema(position_col: str, packed: bool) -> str:
    return f"{position_col} bigint, doc_id bigint, ids {'binary' if packed else 'array<int>'}"


def _to_record_batches(
    records: Iterator[_Record], position_col: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for first_record in records:
        buffer = [first_record]
        buffered_bytes = first_record[2].nbytes
        while buffered_bytes < SLICE_BYTES and (record := next(records, None)):
            buffer.append(record)
            buffered_bytes += record[2].nbytes + 256
        positions, doc_ids, sequences = zip(*buffer)
        if packed:
            ids = pa.array([sequence.astype("<u4").tobytes() for sequence in sequences])
        else:
            ids = pa.array([sequence.astype(np.int32) for sequence in sequences])
        yield pa.record_batch(
            {
                position_col: positions,
                "doc_id": pa.array(doc_ids, pa.int64()),
                "ids": ids,
            }
        )
