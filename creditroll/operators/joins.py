"""Equi-joins that keep tasks balanced when join keys are skewed.

Spark's adaptive skew handling only applies when both sides come straight from a shuffle and no
later step relies on the join's partitioning. These joins do not depend on that: a small side is
broadcast after a size check, and otherwise hot keys are detected and salted.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.runtime.scratch import materialise_with_metrics
from creditroll.runtime.sizing import (
    HOT_KEY_ROWS,
    HOT_PAIRING_ROWS,
    RowThreshold,
    repartition_for_compute,
    is_broadcastable,
    get_shuffle_partitions,
)

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLED_HITS = 50
# Sums of floats and collected lists can differ between two attempts of the same task.
_UNSTABLE_TYPE_PATTERN = re.compile(r"\b(float|double|array|map)\b")


def get_max_salt_buckets(df: DataFrame) -> int:
    """Return the salt bucket limit per key. Hashing needs many buckets per task to balance load."""
    return 16 * get_shuffle_partitions(df)


@dataclass(frozen=True)
class Salting:
    """Salts hot join keys. `hot_keys` maps each `salt_key` to its bucket count, `salt_ways`."""

    key_hash: Column
    hot_keys: DataFrame

    @classmethod
    def plan(
        cls, df: DataFrame, join_keys: Sequence[str], threshold: RowThreshold
    ) -> "Salting | None":
        """Estimate salt bucket counts from a sample of the keys; return None if no key is hot.

        The hot-key table is broadcast, so it is capped at `get_max_salt_buckets` rows. The cap
        scales with the task count, so any excluded key holds under a sixteenth of one task's share.
        A wrong estimate affects performance but never results.
        """
        hot_key_rows = threshold.for_session_of(df)
        max_buckets = get_max_salt_buckets(df)
        fraction = min(1.0, _SAMPLED_HITS / hot_key_rows)
        # Equal numbers of different widths hash differently, so cast both sides to these types.
        dtypes = dict(df.dtypes)
        key_hash = F.xxhash64(
            *(F.col(column).try_cast(dtypes[column]) for column in join_keys)
        )
        hot_keys, metrics = materialise_with_metrics(
            df.select(*join_keys)
            .sample(fraction, seed=0)
            .groupBy(key_hash.alias("salt_key"))
            .agg((F.count("*") / (fraction * hot_key_rows)).alias("load"))
            .filter("load > 1")
            .orderBy(F.desc("load"))
            .limit(max_buckets)
            .selectExpr(
                "salt_key", f"int(least(ceil(load), {max_buckets})) AS salt_ways"
            ),
            found="count(*)",
        )
        return cls(key_hash, hot_keys) if metrics["found"] else None

    def with_ways(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the salt bucket count for each row's key, which is 1 unless the key is hot."""
        joined = df.join(
            F.broadcast(self.hot_keys), self.key_hash == F.col("salt_key"), "left"
        )
        return joined.select(
            *df.columns, F.coalesce("salt_ways", F.lit(1)).alias(output_col)
        )

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add `salt_col`, which spreads each hot key's rows over buckets and is 0 for other keys.

        The salt is a hash, so it is deterministic across task retries. The hash includes the input
        partition ID so that duplicate rows are spread too.
        """
        stable_cols = [
            column
            for column, dtype in df.dtypes
            if not _UNSTABLE_TYPE_PATTERN.search(dtype)
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *stable_cols)
        return self.with_ways(df, salt_col).withColumn(
            salt_col, F.pmod(row_hash, salt_col).cast("int")
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row of a hot key once for every salt that `scatter` can assign."""
        salts = F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
        return self.with_ways(df, salt_col).withColumn(salt_col, salts)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Detecting hot keys takes a pass over the
    key columns of `facts`; if that is expensive, pass a scan with the same keys as `skew_of`.
    """
    join_keys = _normalise_join_keys(on)
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    key_source = facts if skew_of is None else skew_of
    salting = (
        None
        if is_broadcastable(key_source)
        else Salting.plan(key_source, join_keys, HOT_KEY_ROWS)
    )
    if salting is None:
        return facts.join(dimension, join_keys, how)
    salted_dimension = salting.replicate(dimension, "salt")
    return (
        salting.scatter(facts, "salt")
        .join(salted_dimension, [*join_keys, "salt"], how)
        .drop("salt")
    )


def grid_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    *,
    skew_of: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both have skewed keys.

    Hot keys are salted in two dimensions: left rows are spread over grid rows, right rows over grid
    columns, and each tile is joined independently. `skew_of` gives a scan to sample for each side.
    """
    join_keys = _normalise_join_keys(on)
    if is_broadcastable(left) and is_broadcastable(right):
        return repartition_for_compute(left).join(F.broadcast(right), join_keys)
    left_salting, right_salting = (
        Salting.plan(side, join_keys, HOT_PAIRING_ROWS)
        for side in skew_of or (left, right)
    )
    if left_salting:
        left, right = left_salting.scatter(left, "tile_row"), left_salting.replicate(
            right, "tile_row"
        )
        join_keys.append("tile_row")
    if right_salting:
        left, right = right_salting.replicate(
            left, "tile_column"
        ), right_salting.scatter(right, "tile_column")
        join_keys.append("tile_column")
    return (
        repartition_for_compute(left, *join_keys)
        .join(right, join_keys)
        .drop("tile_row", "tile_column")
    )


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, key_exprs: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key, a list of SQL expressions, is not already stored.

    Keys are assumed to be nearly unique on both sides. A small incoming batch is used to prefilter
    the stored keys, so that a large table is scanned but not shuffled.
    """
    key_cols = {f"key_{index}": F.expr(expr) for index, expr in enumerate(key_exprs)}
    join_keys = list(key_cols)
    keyed = incoming.withColumns(key_cols)
    stored_keys = stored.withColumns(key_cols).select(join_keys)
    return keyed.join(
        prefilter_stored_rows(keyed, stored_keys, join_keys), join_keys, "left_anti"
    ).drop(*join_keys)


def prefilter_stored_rows(
    incoming: DataFrame, stored: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return `stored`, filtered to the incoming keys if only `incoming` is broadcastable."""
    if is_broadcastable(stored) or not is_broadcastable(incoming):
        return stored
    return stored.join(F.broadcast(incoming.select(join_keys)), join_keys, "left_semi")


class CachedLookupJoin:
    """A `lookup_join` for iterative jobs that salts, shuffles and caches the facts only once.

    The cache keeps its lineage, so Spark recomputes the partitions of a lost executor.
    """

    def __init__(self, facts: DataFrame, on: str):
        self._facts = facts
        self._on = on
        self._salting: Salting | None = None
        self._placed: DataFrame | None = None

    def join(self, dimension: DataFrame) -> DataFrame:
        if is_broadcastable(dimension):
            return self._facts.join(F.broadcast(dimension), self._on)
        if self._placed is None:
            self._salting = Salting.plan(self._facts, [self._on], HOT_KEY_ROWS)
            facts = (
                self._salting.scatter(self._facts, "salt")
                if self._salting
                else self._facts
            )
            self._placed = (
                repartition_for_compute(facts, *self._key)
                .sortWithinPartitions(*self._key)
                .persist()
            )
        salted_dimension = (
            self._salting.replicate(dimension, "salt") if self._salting else dimension
        )
        return self._placed.join(salted_dimension.hint("merge"), self._key).drop("salt")

    @property
    def _key(self) -> list[str]:
        return [self._on, "salt"] if self._salting else [self._on]

    def close(self) -> None:
        if self._placed is not None:
            self._placed.unpersist()


def _normalise_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
