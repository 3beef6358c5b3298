"""64-bit SimHash (Charikar, 2002) and its blocking keys (Manku et al., 2007), in Spark SQL."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LANE_MASK = 0x1111_1111_1111_1111
_BOTH_HALVES_MASK = 0x1_0000_0001
# The largest count that fits in the top lane without overflowing into the sign bit.
_CHUNK_SIZE = 7
# Shuffling and sorting a key costs about as much as this many fingerprint comparisons.
_COMPARISONS_PER_KEY = 60


def compute_simhashes(
    df: DataFrame, key_cols: Sequence[str], features_col: str
) -> DataFrame:
    """Compute each key's `simhash`: the bitwise majority of the hashed `features_col` elements.

    Higher-order array functions are interpreted, so set bits are counted in an aggregation that
    supports codegen. Counters are packed: per chunk into the 4-bit lanes of 4 longs, then per key
    (up to a billion features) into the 32-bit halves of 32 longs. Keys without features are dropped.
    """
    size_expr = f"array_size({features_col})"
    hash_exprs = (
        f"if(at + {n} < {size_expr}, xxhash64(get({features_col}, at + {n})), 0L) AS hash_{n}"
        for n in range(_CHUNK_SIZE)
    )

    def count_chunk_bits(bit: int) -> str:
        masked_hashes = (
            f"(shiftright(hash_{n}, {bit}) & {_LANE_MASK}L)" for n in range(_CHUNK_SIZE)
        )
        return f"{' + '.join(masked_hashes)} AS lanes_{bit}"

    def sum_bit_counts(bit: int) -> Column:
        chunk_counts = (
            f"shiftright(lanes_{bit % 4}, {bit - bit % 4}) & {15 * _BOTH_HALVES_MASK}L"
        )
        return F.expr(f"sum({chunk_counts}) AS votes_{bit}")

    def extract_majority_bits(bit: int) -> str:
        """Add the `head_start` bias so only a strict majority carries into bit 30 of each half."""
        return f"shiftleft(shiftright(head_start + votes_{bit}, 30) & {_BOTH_HALVES_MASK}L, {bit})"

    chunk_offsets = f"explode(if({size_expr} > 0, sequence(0, {size_expr} - 1, {_CHUNK_SIZE}), NULL))"
    majority_bias = F.expr(
        f"({2**30 - 1} - sum(voters) div 2) * {_BOTH_HALVES_MASK}L AS head_start"
    )
    return (
        df.withColumn("at", F.expr(chunk_offsets))
        .selectExpr(
            *key_cols, f"least({size_expr} - at, {_CHUNK_SIZE}) AS voters", *hash_exprs
        )
        .selectExpr(*key_cols, "voters", *map(count_chunk_bits, range(4)))
        .groupBy(*key_cols)
        .agg(majority_bias, *map(sum_bit_counts, range(32)))
        .selectExpr(
            *key_cols, f"{' | '.join(map(extract_majority_bits, range(32)))} AS simhash"
        )
    )


def distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def build_blocking_keys(
    fingerprint: Column, max_distance: int, n_blocks: int
) -> Column:
    """Build an array of blocking keys; fingerprints within `max_distance` bits share at least one.

    By the pigeonhole principle, such a pair matches on at least `n_blocks - max_distance` blocks,
    so one key is generated for each combination of that many blocks.
    """
    masks = [
        sum(1 << bit for bit in range(64) if bit % n_blocks in selected_blocks)
        for selected_blocks in combinations(range(n_blocks), n_blocks - max_distance)
    ]
    signed_masks = [mask - 2**64 if mask >> 63 else mask for mask in masks]
    return F.array(
        *(
            F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask))
            for mask in signed_masks
        )
    )


def choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the block count with the lowest estimated search cost.

    More blocks produce more keys, but each covers more bits and yields fewer false positives.
    The choice affects only performance, never the results.
    """

    def estimate_cost(n_blocks: int) -> float:
        expected_collisions = n_fingerprints / 2 ** (
            64 * (n_blocks - max_distance) / n_blocks
        )
        return math.comb(n_blocks, max_distance) * (
            _COMPARISONS_PER_KEY + expected_collisions
        )

    return min(range(max_distance + 1, max_distance + 8), key=estimate_cost)
