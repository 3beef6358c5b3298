"""Test generic operators against brute-force results, using small- and large-input plans."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby
from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from creditroll.operators import chunks, joins, keyed, ordering
from creditroll.operators.overlap import OverlapThreshold, overlapping_sets
from creditroll.operators.periods import build_validity_periods
from creditroll.runtime.sizing import HOT_KEY_ROWS
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    create_test_session,
    write_table,
)

# Skewed input: a third of these rows have key 0, and a sixth have a null key.
FACTS = [([0, 0, None, n % 40, n % 41, n % 43][n % 6], n) for n in range(300)]
SPARSE_NUMBERS = list(
    accumulate(Random(1).choices([1, 1, 1, 4, 2**40], k=99), initial=-30)
)


@pytest.fixture
def table(tmp_path):
    """Return a factory for Parquet-backed DataFrames, so operators can estimate input size."""

    def create_parquet_df(session, schema, rows):
        path = tmp_path / f"{uuid4().hex}.parquet"
        write_table(path, schema, Random(2).sample(rows, len(rows)))
        return session.read.schema(schema).parquet(str(path))

    return create_parquet_df


def max_task_row_fraction(df):
    row_counts = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_with_different_key_types(
    large_scale, table, how
):
    fact_df = table(large_scale, "key int, fact int", FACTS)
    dim_df = table(
        large_scale, "key bigint, name string", [(0, "a"), (0, "b"), (3, "c")]
    )
    expected = collect_sorted_rows(fact_df.join(dim_df, "key", how))
    assert (
        collect_sorted_rows(joins.lookup_join(fact_df, dim_df, "key", how)) == expected
    )


def test_lookup_join_distributes_hot_key_across_partitions(large_scale, table):
    fact_df = table(large_scale, "key int, fact int", [(0, n) for n in range(600)])
    dim_df = table(large_scale, "key int", [(0,)])
    assert max_task_row_fraction(fact_df.join(dim_df, "key")) == 1
    assert max_task_row_fraction(joins.lookup_join(fact_df, dim_df, "key")) < 0.6


def test_salted_key_count_scales_with_shuffle_partitions(spark):
    session = create_test_session(
        spark, {"spark.sql.shuffle.partitions": 64, HOT_KEY_ROWS.setting: 10}
    )
    fact_df = session.range(900 * 30).selectExpr("id % 900 AS key")
    salting = joins.Salting.plan(fact_df, ["key"], HOT_KEY_ROWS)
    assert collect_sorted_rows(
        salting.with_ways(fact_df, "ways").select("ways").distinct()
    ) == [(3,)]


def test_salt_ignores_columns_that_may_change_on_task_retry(spark):
    salting = joins.Salting(
        F.lit(0), spark.sql("SELECT 0 AS salt_key, 1000 AS salt_ways")
    )

    def compute_salts(total, collected_values):
        df = spark.range(20).withColumns(
            {"total": F.lit(total), "all": F.lit(collected_values)}
        )
        return collect_sorted_rows(salting.scatter(df, "salt"), "id", "salt")

    assert compute_salts(0.1 + 0.2 + 0.3, [1, 2]) == compute_salts(
        0.3 + 0.2 + 0.1, [2, 1]
    )


def test_grid_salted_join_is_correct_and_balanced_when_both_sides_are_skewed(
    any_scale, table
):
    left_df = table(any_scale, "key int, a int", FACTS)
    right_df = table(
        any_scale, "key int, b int", FACTS[:90] + [(3, n) for n in range(30)]
    )
    joined_df = joins.grid_salted_join(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_task_row_fraction(joined_df) < 0.5


def test_small_batch_prefilters_large_table_before_anti_join(spark, table):
    session = create_test_session(spark, {"spark.sql.autoBroadcastJoinThreshold": 2000})
    existing_df = table(session, "key int", [(None,), *((n,) for n in range(5000))])
    incoming_df = table(session, "key int", [(None,), (7,), (-7,)])
    assert collect_sorted_rows(
        joins.filter_new_rows(incoming_df, existing_df, ["coalesce(key, -1)"])
    ) == [(-7,)]


def test_first_and_last_per_key_preserve_nulls(spark, table):
    df = table(
        spark,
        "key int, at int, value string",
        [(1, 1, None), (1, 2, "x"), (1, 3, None)],
    )
    assert collect_sorted_rows(keyed.first_per_key(df, ["key"], "at")) == [(1, 1, None)]
    assert collect_sorted_rows(keyed.last_per_key(df, ["key"], "at")) == [(1, 3, None)]


def test_deterministic_max_by_breaks_ties_by_lowest_value(spark, table):
    df = table(
        spark, "name string, score int", [("a", None), ("c", 2), ("b", 2), ("A", 1)]
    )
    assert collect_sorted_rows(df.agg(keyed.deterministic_max_by("name", "score"))) == [
        ("b",)
    ]


def test_running_totals_reset_per_group_across_partitions(any_scale, table):
    rows = [(0 if n % 5 else n % 3, n) for n in range(200)]
    df = table(any_scale, "team int, n int", rows)
    expected = [
        (team, n, sum(m for t, m in rows if t == team and m <= n)) for team, n in rows
    ]
    totals_df = ordering.with_running_total(df, "total", "n", ["n"], per=["team"])
    assert_same_rows(collect_sorted_rows(totals_df), expected)


def test_row_numbers_are_consecutive_across_partitions(any_scale, table):
    df = table(any_scale, "n bigint", [(n,) for n in SPARSE_NUMBERS])
    expected = [
        (n, row_number) for row_number, n in enumerate(reversed(SPARSE_NUMBERS), 1)
    ]
    assert_same_rows(
        collect_sorted_rows(ordering.with_row_number(df, "place", [F.desc("n")])),
        expected,
    )


@pytest.mark.parametrize("limit", [2, 1001])
def test_top_per_group_with_small_and_large_limits(large_scale, table, limit):
    group_sizes = {1: 1200, 2: 3}
    rows = [(team, n) for team, size in group_sizes.items() for n in range(size)]
    df = table(large_scale, "team int, n int", rows)
    top_df = ordering.top_per_group(df, ["team"], ["n"], limit)
    assert_same_rows(
        collect_sorted_rows(top_df), [(team, n, n + 1) for team, n in rows if n < limit]
    )


@pytest.mark.parametrize("limit", [1, 37, 100, 101])
def test_take_first_rows_handles_sequence_gaps(spark, table, limit):
    df = table(spark, "n bigint", [(n,) for n in SPARSE_NUMBERS])
    expected = [(n,) for n in SPARSE_NUMBERS[:limit]]
    assert_same_rows(
        collect_sorted_rows(chunks.take_first_rows(df, "n", limit)), expected
    )


def test_chunks_have_equal_size_despite_sequence_gaps(any_scale, table):
    chunked = chunks.Chunks(
        table(any_scale, "n bigint", [(n,) for n in SPARSE_NUMBERS]), "n", 7
    )
    expected = [(i // 7 + 1, n) for i, n in enumerate(SPARSE_NUMBERS)]
    assert chunked.count == 15
    assert_same_rows(collect_sorted_rows(chunked.select(1, 4)), expected[:28])
    assert_same_rows(collect_sorted_rows(chunked.select(5, 15)), expected[28:])


def test_validity_periods_merge_runs_spanning_entire_partitions(any_scale, table):
    timelines = {
        "steady": [1] * 5 + [2] * 150 + [1],
        "restless": Random(3).choices([1, 2], k=40),
    }
    expected = []
    for key, values in timelines.items():
        starts = [
            next(run) for _, run in groupby(enumerate(values), lambda event: event[1])
        ]
        ends = [start for start, _ in starts[1:]] + [None]
        for version, ((start, value), end) in enumerate(zip(starts, ends), 1):
            expected.append((key, version, value, start, end))
    rows = [
        (key, *event)
        for key, values in timelines.items()
        for event in enumerate(values)
    ]
    df = table(any_scale, "title string, at int, rating int", rows)
    assert_same_rows(
        collect_sorted_rows(build_validity_periods(df, "title", "at", "rating")),
        expected,
    )


@pytest.mark.parametrize(
    "threshold", [OverlapThreshold(3), OverlapThreshold(1, Fraction(2, 5))], ids=str
)
def test_overlap_join_matches_brute_force(large_scale, table, threshold):
    rng = Random(4)
    weights = [1 / (item + 1) for item in range(40)]
    sets = {
        n: set(rng.choices(range(40), weights, k=rng.randint(1, 12))) for n in range(60)
    }
    sets |= {60: set(range(30)), 61: set(range(5, 40)), 62: set(range(20))}
    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared_count)
        for a, b in combinations(sets, 2)
        if (shared_count := len(sets[a] & sets[b])) >= threshold.min_shared
        and Fraction(shared_count, len(sets[a] | sets[b])) >= threshold.min_jaccard
    ]
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    pairs_df = overlapping_sets(
        table(large_scale, "set_id int, item int", members), threshold
    )
    assert_same_rows(collect_sorted_rows(pairs_df), expected)
