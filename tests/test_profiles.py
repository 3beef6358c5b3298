"""Test approximate profiling statistics against exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from creditroll.plans.quality import profiles
from creditroll.schema import FEED_COLUMNS
from tests.samples import MISSING_VALUES
from tests.support import (
    write_data_dir,
    collect_sorted_rows,
    get_test_data_dir,
    read_table_rows,
)


@pytest.fixture(params=["supplied", "awkward", "empty"])
def data_dir(request):
    if request.param == "supplied":
        return get_test_data_dir("sf0.01")
    return request.getfixturevalue(request.param)


def about(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def assert_heavy_keys_are_found(spark, data_dir):
    feed = read_table_rows(data_dir, "catalog_feed")
    keys = ((column, row[column]) for row in feed for column in ("tconst", "nconst"))
    counts = Counter(key for key in keys if key[1] not in MISSING_VALUES)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(profiles.approx_heavy_keys(spark, data_dir))
    }
    tolerance = len(feed) / 1000
    assert {
        key for key, count in counts.items() if count > 2 * tolerance
    } <= estimates.keys()
    assert all(
        counts[key] >= tolerance >= abs(estimate - counts[key])
        for key, estimate in estimates.items()
    )


def test_feed_profile(spark, data_dir):
    feed = read_table_rows(data_dir, "catalog_feed")
    expected = {}
    for column in FEED_COLUMNS:
        non_missing = [row[column] for row in feed if row[column] not in MISSING_VALUES]
        max_length = max(map(len, non_missing), default=None)
        expected[column] = (
            len(feed) - len(non_missing),
            len(non_missing),
            max_length,
            about(non_missing),
        )
    actual = collect_sorted_rows(profiles.approx_feed_profile(spark, data_dir))
    assert {row[0]: row[1:] for row in actual} == expected


def test_counts_distinct_people_and_titles_per_genre_across_feed_and_updates(
    spark, data_dir
):
    credits_by_genre = defaultdict(list)
    for row in read_table_rows(data_dir, "catalog_feed") + read_table_rows(
        data_dir, "feed_updates"
    ):
        has_required_fields = (
            row["nconst"] not in MISSING_VALUES and row["genres"] not in MISSING_VALUES
        )
        if has_required_fields and (row["tconst"] or "").startswith("tt"):
            for genre in row["genres"].split(","):
                credits_by_genre[genre].append((row["nconst"], row["tconst"]))
    expected = {
        genre: tuple(map(about, zip(*pairs)))
        for genre, pairs in credits_by_genre.items()
    }
    actual = collect_sorted_rows(profiles.approx_people_per_genre(spark, data_dir))
    assert {row[0]: row[1:] for row in actual} == expected


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "stored_contents"):
        for measure in ("num_votes", "average_rating", "runtime_minutes"):
            if row[measure] is not None:
                groups[row["type"], measure].append(row[measure])
    actual = collect_sorted_rows(profiles.approx_vote_quantiles(spark, data_dir))
    assert len({row[:3] for row in actual}) == len(actual) == 5 * len(groups)
    for content_type, measure, percentile, count, value in actual:
        values = sorted(groups[content_type, measure])
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.002 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_keys(spark, data_dir):
    assert_heavy_keys_are_found(spark, data_dir)


def test_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    titles = [
        f"tt{n}" if n % 480 else "tt0" for n in range(4 * profiles.MAX_TRACKED_KEYS)
    ]
    feed = [
        {"line_no": line_no, "tconst": tconst} for line_no, tconst in enumerate(titles)
    ]
    assert_heavy_keys_are_found(spark, write_data_dir(tmp_path, catalog_feed=feed))
