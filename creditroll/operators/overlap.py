"""An exact set similarity join that avoids pairing all sets that contain a frequent item.

It uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With items sorted by ascending
frequency, two sets that share k items must share one before the last k - 1 items of either set.

1. Only each set's *prefix*, all but those last items, is indexed. The most frequent items, such as
   a series with a very large crew, are therefore in no prefix and produce no pairs.
2. Sets with overlapping prefixes are candidates, unless too few items remain for them to match.
3. Items outside the prefix are looked up only for these candidates.

Sets are stored as one row per item throughout and are never collected into arrays.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditroll.operators.joins import (
    lookup_join,
    get_max_salt_buckets,
    grid_salted_join,
)
from creditroll.runtime.scratch import materialise, materialise_for_size_stats
from creditroll.runtime.sizing import (
    HOT_PAIRING_ROWS,
    LARGE_SET_ROWS,
    repartition_for_compute,
    repartition_if_small,
)

_PAIR_COLUMNS = ("set_a", "set_b", "size_a", "size_b")


@dataclass(frozen=True)
class OverlapThreshold:
    """Two sets match if they share at least `min_shared` items and reach `min_jaccard`."""

    min_shared: int = 1
    min_jaccard: Fraction = Fraction(0)

    def for_set(self, size: str = "size") -> Column:
        """Return the minimum overlap between a set of this size and any of its matches."""
        return self._at_least(self.min_jaccard, size)

    def for_pair(self, combined_size: str = "size_a + size_b") -> Column:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        return self._at_least(self.min_jaccard / (1 + self.min_jaccard), combined_size)

    def _at_least(self, ratio: Fraction, size: str) -> Column:
        """Return `max(min_shared, ceil(ratio * size))` without floating-point error."""
        numerator, denominator = ratio.as_integer_ratio()
        ceiling = f"({numerator} * ({size}) + {denominator - 1}) div {denominator}"
        return F.expr(f"greatest({self.min_shared}, {ceiling})")


def with_frequency(members: DataFrame) -> DataFrame:
    """Add `frequency`, the number of rows that have the same `item`."""
    return lookup_join(
        members, members.groupBy("item").agg(F.count("*").alias("frequency")), "item"
    )


def overlapping_sets(
    members: DataFrame,
    threshold: OverlapThreshold,
    *,
    sums: Sequence[str] = (),
    side: str | None = None,
    passive: str | None = None,
    index_if: str = "true",
) -> DataFrame:
    """Return one row per matching pair: `set_a` < `set_b`, `size_a`, `size_b` and `shared`.

    Args:
        members: A scan of distinct `set_id` and `item`, optionally with the items' `frequency`.
        threshold: The minimum overlap for two sets to match.
        sums: Item-level columns to sum over the shared items of each pair.
        side: A set-level boolean. If given, only sets with opposite values are paired.
        passive: A set-level boolean. Pairs where it is true for both sets are excluded.
        index_if: A predicate on `frequency` and `size` that truncates a set's prefix. The caller
            is responsible for finding pairs whose truncated prefixes do not overlap.
    """
    flagged_members = materialise(_mark_prefixes(members, threshold, index_if))
    index = flagged_members.filter("indexed")
    candidates = materialise(
        _prefix_matches(
            index, threshold, sums, *_build_pairing_groups_sql(side, passive)
        )
    )

    # The prefix of `set_a` ends first, so every shared item not yet counted is in its suffix.
    unindexed = flagged_members.filter("NOT indexed").selectExpr(
        "set_id AS set_a", "item", *sums
    )
    probes = materialise_for_size_stats(
        grid_salted_join(candidates.select(*_PAIR_COLUMNS), unindexed, "set_a")
    )
    set_b_items = flagged_members.selectExpr("set_id AS set_b", "item")
    suffix_matches = lookup_join(
        probes, set_b_items, ["set_b", "item"], "left_semi"
    ).withColumn("shared", F.lit(1))
    return (
        candidates.unionByName(suffix_matches.drop("item"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(*(F.sum(column).alias(column) for column in ("shared", *sums)))
        .filter(F.col("shared") >= threshold.for_pair())
        .selectExpr(
            "least(set_a, set_b) AS set_a",
            "greatest(set_a, set_b) AS set_b",
            "if(set_a < set_b, size_a, size_b) AS size_a",
            "if(set_a < set_b, size_b, size_a) AS size_b",
            "shared",
            *sums,
        )
    )


def _mark_prefixes(
    members: DataFrame, threshold: OverlapThreshold, index_if: str
) -> DataFrame:
    """Return members whose item is in multiple sets, flagging prefix items as `indexed`.

    `behind` is an upper bound on the number of more frequent items in the set. `size`, `unindexed`
    and `prefix_end` are set-level columns.

    Very large sets are not sorted. Each of their items gets its own window partition, ranks as the
    rarest and is indexed. No matches are lost, because a longer prefix only adds candidates.
    """
    set_sizes = members.groupBy("set_id").agg(F.count("*").alias("vast_size"))
    large_sets = set_sizes.filter(
        F.col("vast_size") > LARGE_SET_ROWS.for_session_of(members)
    )
    members_with_freq = (
        members if "frequency" in members.columns else with_frequency(members)
    )

    is_large = F.col("vast_size").isNotNull()
    frequency_window = Window.partitionBy("set_id", "lone_item").orderBy(
        "frequency", "item"
    )
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_indexed = F.max(
        F.when(F.col("indexed") & ~is_large, F.struct("frequency", "item"))
    )
    joined = lookup_join(
        members_with_freq,
        materialise_for_size_stats(large_sets),
        "set_id",
        "left",
        skew_of=members,
    )
    joined = joined.withColumn("lone_item", F.when(is_large, F.col("item")))
    return (
        repartition_if_small(joined, "set_id", "lone_item")
        .withColumn("size", F.coalesce("vast_size", F.count("*").over(set_window)))
        .withColumn("behind", F.col("size") - F.row_number().over(frequency_window))
        .filter(f"frequency > 1 AND size >= {threshold.min_shared}")
        .withColumn(
            "indexed", (F.col("behind") + 1 >= threshold.for_set()) & F.expr(index_if)
        )
        .withColumns(
            {
                "unindexed": F.count_if(~F.col("indexed")).over(set_window),
                "prefix_end": F.struct(is_large, last_indexed.over(set_window)),
            }
        )
        .drop("vast_size", "lone_item")
    )


def _build_pairing_groups_sql(side: str | None, passive: str | None) -> tuple[str, str]:
    """Build SQL for a set's pairing group and for the array of groups it can be paired with."""
    if side:
        return side, f"array(NOT {side})"
    if passive:
        return passive, f"if({passive}, array(false), array(false, true))"
    return "true", "array(true)"


def _prefix_matches(
    index: DataFrame,
    threshold: OverlapThreshold,
    sums: Sequence[str],
    camp: str,
    partner_camps: str,
) -> DataFrame:
    """Count shared prefix items per pair, keeping pairs that can still reach the threshold.

    Very frequent items are salted by `tile` to distribute their matches across tasks.
    """
    rows_per_tile = HOT_PAIRING_ROWS.for_session_of(index)
    num_tiles_sql = (
        f"int(least(frequency div {rows_per_tile} + 1, {get_max_salt_buckets(index)}))"
    )
    left = index.selectExpr(
        "item",
        f"{camp} AS camp",
        f"pmod(hash(set_id), {num_tiles_sql}) AS tile",
        "set_id AS set_a",
        "size AS size_a",
        "prefix_end AS end_a",
        "unindexed AS unindexed_a",
        *sums,
    )
    right = index.selectExpr(
        "item",
        f"explode({partner_camps}) AS camp",
        f"explode(sequence(0, {num_tiles_sql} - 1)) AS tile",
        "set_id AS set_b",
        "size AS size_b",
        "prefix_end AS end_b",
        "behind AS behind_b",
    )
    join_keys = ["item", "camp", "tile"]
    left_prefix_ends_first = F.expr(
        "(end_a AS last, set_a AS id) < (end_b AS last, set_b AS id)"
    )
    return (
        repartition_for_compute(left, *join_keys)
        .join(repartition_for_compute(right, *join_keys).hint("merge"), join_keys)
        .filter(
            left_prefix_ends_first
            & (F.least("size_a", "size_b") >= threshold.for_pair())
        )
        .groupBy(*_PAIR_COLUMNS, "unindexed_a")
        .agg(
            F.count("*").alias("shared"),
            F.min("behind_b").alias("behind_b"),
            *(F.sum(column).alias(column) for column in sums),
        )
        .filter(
            F.col("shared") + F.least("unindexed_a", "behind_b") >= threshold.for_pair()
        )
        .drop("unindexed_a", "behind_b")
    )
