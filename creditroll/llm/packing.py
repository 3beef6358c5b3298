"""Best-fit bin packing of documents into training sequences of several allowed lengths.

A document is split into chunks only if it exceeds the maximum length. Chunks are hash-partitioned
into pools of bounded size, which tasks pack independently. Only the last few sequences of a pool can
be underfilled, so the overhead compared with global packing is tiny and does not grow with the corpus.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.llm.arrow_tasks import ship_library
from creditroll.llm.tables import read_documents
from creditroll.llm.tokens import EOS_TOKEN_ID, count_text_tokens, encode_text
from creditroll.runtime.scratch import materialise_with_metrics
from creditroll.runtime.sizing import repartition_for_compute

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_POOL = 10_000

_PIECE_SCHEMA = (
    "doc_id long, copy_no long, doc_tokens long, doc_offset long, n_tokens long"
)
_PLACE_SCHEMA = "bin_id long, bin_offset long, bin_tokens long, capacity long"


def compute_training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: int = 128,
    attention_parity: int = 32_768,
) -> dict[int, float]:
    """Return the training cost of a sequence of each length, in tokens.

    The cost is the token count plus a fixed `overhead` and a quadratic attention term, which equals
    the token count at length `attention_parity`.
    """
    return {
        length: overhead + length * (1 + length / attention_parity)
        for length in lengths
    }


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing plan for all documents; see `pack_lengths` for the output columns."""
    return pack_documents(read_documents(spark, data_dir))


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Build a packing plan with one EOS token after each text. A null text has only that token."""
    n_tokens = count_text_tokens("text", tokenizer_file) + 1
    return pack_lengths(documents.select("doc_id", n_tokens.alias("n_tokens")), costs)


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign the tokens of (`doc_id`, `n_tokens`) rows to bins; `costs` maps capacity to cost.

    Each output row is a chunk: `n_tokens` of a document's `doc_tokens`, starting at `doc_offset`,
    placed at `bin_offset` in bin `bin_id`, which uses `bin_tokens` of its `capacity`. Duplicate rows
    are all packed and distinguished by `copy_no`. A null doc_id is treated as a regular id, rows
    without tokens produce no chunks, and other columns are ignored. Input order does not matter.
    """
    costs = dict(costs or compute_training_costs())
    max_length = max(costs)
    documents, metrics = materialise_with_metrics(
        lengths.selectExpr("bigint(doc_id) AS doc_id", "bigint(n_tokens) AS n_tokens")
        .groupBy("doc_id", "n_tokens")
        .agg(F.count("*").alias("copies")),
        pieces=f"sum(copies * ceil(greatest(n_tokens, 0) / {max_length}))",
    )
    num_pools = max(math.ceil((metrics["pieces"] or 0) / pieces_per_pool), 1)
    chunks = (
        documents.filter("n_tokens > 0")
        .withColumn("copy_no", F.expr("explode(sequence(0L, copies - 1))"))
        .withColumn(
            "doc_offset", F.expr(f"explode(sequence(0L, n_tokens - 1, {max_length}))")
        )
        .selectExpr(
            "doc_id",
            "copy_no",
            "n_tokens AS doc_tokens",
            "doc_offset",
            f"least(n_tokens - doc_offset, {max_length}) AS n_tokens",
            f"pmod(xxhash64(doc_id, copy_no, doc_offset, n_tokens), {num_pools}) AS pool",
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in ("doc_id", "copy_no", "doc_tokens", "doc_offset")
        ]
        pool = pool.sort_by([("n_tokens", "descending"), *tiebreakers])
        bins, offsets, loads = pack_best_fit(pool["n_tokens"].to_pylist(), costs)
        capacities = np.array([find_cheapest_capacity(load, costs) for load in loads])
        placements = {
            "bin_id": bins * num_pools + pool["pool"].to_numpy(),
            "bin_offset": offsets,
            "bin_tokens": loads[bins],
            "capacity": capacities[bins],
        }
        return pa.table(
            {name: pool[name] for name in pool.column_names if name != "pool"}
            | placements
        )

    ship_library(lengths.sparkSession)
    grouped_chunks = repartition_for_compute(chunks, "pool").groupBy("pool")
    return grouped_chunks.applyInArrow(pack_pool, f"{_PIECE_SCHEMA}, {_PLACE_SCHEMA}")


def build_packed_sequences(
    plan: DataFrame,
    documents: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Apply a `pack_documents` plan, returning `ids` and `piece_starts` for each `bin_id`.

    `end_id` terminates each document and pads a sequence beyond its `bin_tokens`. Texts are
    deduplicated on doc_id and token count, so one text is used for all rows that share both.
    """
    ids_with_eos = F.array_append(encode_text("text", tokenizer_file), end_id)
    encoded_df = (
        documents.select(F.col("doc_id").alias("owner"), ids_with_eos.alias("ids"))
        .groupBy("owner", F.size("ids").cast("bigint").alias("length"))
        .agg(F.max("ids").alias("ids"))
    )
    chunk = F.expr("struct(bin_offset, slice(ids, doc_offset + 1, n_tokens) AS ids)")
    padding = f"array_repeat({end_id}, int(capacity - bin_tokens))"
    return (
        plan.join(encoded_df, F.expr("doc_id <=> owner AND doc_tokens = length"))
        .groupBy("bin_id", "bin_tokens", "capacity")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
        .selectExpr(
            "bin_id",
            "bin_tokens",
            f"concat(flatten(pieces.ids), {padding}) AS ids",
            "pieces.bin_offset AS piece_starts",
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack chunks sorted by descending size; return their bins, their offsets and each bin's load.

    Each chunk goes to the open bin of any capacity with the tightest fit, with ties going to the
    oldest bin. If none fits, a new bin is opened with the capacity that has the lowest cost per
    token, counting only as many tokens as remain to be packed.
    """
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(capacity, remaining_tokens), capacity)
                for capacity, cost in costs.items()
                if capacity >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return np.array(bins), np.array(offsets), np.array(loads)


def find_cheapest_capacity(load: int, costs: Mapping[int, float]) -> int:
    """Return the cheapest capacity that fits `load`, used to downsize a finished bin."""
    return min(
        (cost, capacity) for capacity, cost in costs.items() if capacity >= load
    )[1]
