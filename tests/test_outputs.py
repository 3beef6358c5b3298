"""Tests for rankings on handwritten data and for the tables and files that jobs write."""

import json
import math

import pytest

from creditroll.plans.catalog import changes, exports
from creditroll.plans.ingest import staging
from creditroll.plans.marts import genre_votes, word_index
from creditroll.plans.reports import publishing, rankings
from creditroll.sources.tables import read_feed
from tests.support import (
    write_data_dir,
    make_feed_row,
    collect_sorted_rows,
    get_test_data_dir,
    read_table_rows,
    make_update_row,
)

ACTOR, DIRECTOR, PRODUCER = 1, 2, 3


@pytest.fixture(scope="module")
def studio(tmp_path_factory):
    roles = {
        (1, 1): ACTOR,
        (2, 1): ACTOR,
        (2, 4): ACTOR,
        (3, 2): ACTOR,
        (3, 3): DIRECTOR,
        (3, 5): DIRECTOR,
        (2, 2): PRODUCER,
        (9, 4): ACTOR,
    }
    return write_data_dir(
        tmp_path_factory.mktemp("studio"),
        stored_contents=[
            (1, "tt1", "movie", "Unrated", None, None, None, 60_000),
            (2, "tt2", "movie", "Twin", None, None, 9.0, 50_001),
            (3, "tt3", "movie", "At the Threshold", None, None, 9.9, 50_000),
            (4, "tt4", "movie", "Twin", None, None, 2.0, 70_000),
            (5, "tt5", "series", "Twin Series", None, None, 9.9, 90_000),
            (6, "tt6", "movie", "Between", None, None, 5.0, 90_000),
        ],
        stored_titles=[(1, "Zwilling, Der", None, "DE", None, None, False, 2)],
        stored_professions=[
            (ACTOR, "actor"),
            (DIRECTOR, "director"),
            (PRODUCER, "producer"),
        ],
        stored_persons=[(n, f"nm{n}", f"Person {n}", None, None) for n in (1, 2, 3)],
        stored_person_content=[
            (*pair, role, None, None, False) for pair, role in roles.items()
        ],
    )


def test_unrated_movies_rank_first_and_vote_threshold_is_exclusive(spark, studio):
    ranking = collect_sorted_rows(
        rankings.movies_top250(spark, studio), "rank", "tconst"
    )
    assert ranking == [(1, "tt1"), (2, "tt2"), (3, "tt6"), (4, "tt4")]


def test_unrated_actors_rank_last(spark, studio):
    ranking = collect_sorted_rows(
        rankings.top_worst_actors(spark, studio), "rank", "nconst", "avg_rating"
    )
    assert ranking == [(1, "nm2", 2.0), (2, "nm3", 9.0), (3, "nm1", None)]


def test_top_directors_counts_only_movie_credits_for_given_role(spark, studio):
    columns = ("nconst", "number_of_movies")
    assert collect_sorted_rows(
        rankings.top_directors_by_movies(spark, studio), *columns
    ) == [("nm3", 1)]
    producers_df = rankings.top_directors_by_movies(spark, studio, role="producer")
    assert collect_sorted_rows(producers_df, *columns) == [("nm2", 1)]


def test_name_maps_keep_first_position_and_last_value_for_duplicate_keys(
    spark, studio, tmp_path
):
    publishing.ranking_name_maps(spark, studio, tmp_path)
    publishing.genre_name_maps(spark, studio, tmp_path)
    files = tmp_path.glob("name_maps/*/part-*")
    assert {file.parent.name: file.read_text().strip() for file in files} == {
        "report=top250": '{"Unrated":null,"Twin":2.0,"Between":5.0}',
        "report=worst_actors": '{"Person 2":2.0,"Person 3":9.0,"Person 1":null}',
        "report=top_directors": '{"Person 3":1}',
        "report=genre_titles": "{}",
        "report=genre_votes": "{}",
    }


def test_search_requires_all_terms_across_primary_and_alternate_titles(
    spark, studio, tmp_path
):
    word_index.title_word_index(spark, studio, tmp_path)

    def search(query):
        return [
            row.tconst
            for row in word_index.search_titles(spark, tmp_path, query).collect()
        ]

    assert search("TWIN") == ["tt5", "tt4", "tt2"]
    assert search("twin: der Zwilling, der") == ["tt2"]
    assert search("twin threshold") == search("?") == []


def test_export_writes_json_lines_and_overwrites_previous_output(
    spark, awkward, studio, tmp_path
):
    for data_dir in (awkward, studio):
        exports.export_title_documents(spark, data_dir, tmp_path)
    files = tmp_path.glob("title_documents/part-*")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(document["tconst"] for document in documents) == [
        f"tt{n}" for n in range(1, 7)
    ]
    assert all("average_rating" in document for document in documents)


def test_union_of_accepted_and_rejected_rows_equals_feed(spark, awkward, tmp_path):
    staging.feed_rejects(spark, awkward, tmp_path)
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted_rows")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_rows")
    assert collect_sorted_rows(
        accepted_df.union(rejected_df.drop("reason"))
    ) == collect_sorted_rows(read_feed(spark, awkward))


def test_sampling_is_deterministic_and_keeps_all_rows_for_ten_percent_of_titles(
    spark, tmp_path
):
    data_dir = get_test_data_dir("sf0.01")
    feed = read_table_rows(data_dir, "catalog_feed")
    titles = {row["tconst"] for row in feed if (row["tconst"] or "").startswith("tt")}
    sample = dict(
        collect_sorted_rows(
            staging.sample_whole_titles(spark, data_dir), "line_no", "tconst"
        )
    )
    sampled_titles = set(sample.values())
    assert sampled_titles < titles
    assert abs(len(sampled_titles) - len(titles) / 10) <= 1 + 1.2 * math.sqrt(
        len(titles)
    )
    assert sample.keys() == {
        row["line_no"] for row in feed if row["tconst"] in sampled_titles
    }

    title_subset = sorted(titles)[::2]
    rows = [
        make_feed_row(n, tconst=tconst)
        for n, tconst in enumerate([None, "xx1", *title_subset])
    ]
    resampled_df = staging.sample_whole_titles(
        spark, write_data_dir(tmp_path, catalog_feed=rows)
    )
    assert {
        tconst for (tconst,) in collect_sorted_rows(resampled_df, "tconst")
    } == sampled_titles.intersection(title_subset)


def test_rating_upsert_ignores_stale_update_in_later_run(spark, tmp_path):
    newer = make_update_row(1, 1, hour=9, avg_rating="8.0", num_votes="10")
    older = make_update_row(2, 2, hour=3, avg_rating="2.0", num_votes="99")
    results = []
    for updates in ([newer], [older], [newer, older]):
        data_dir = write_data_dir(tmp_path, feed_updates=updates)
        merged_df = changes.upsert_title_ratings(spark, data_dir, tmp_path / "out")
        results += collect_sorted_rows(
            merged_df, "average_rating", "num_votes", "action"
        )
    assert results == [
        (8.0, 10, "inserted"),
        (8.0, 10, "unchanged"),
        (8.0, 10, "unchanged"),
    ]


def test_genre_mart_refresh_is_incremental_and_idempotent(spark, tmp_path):
    updates = [
        make_update_row(1, 1, 0, tconst=None, genres="Drama", num_votes="900"),
        make_update_row(2, 1, 0, tconst="tt2", genres="Drama", num_votes="20"),
    ]
    feed = [make_feed_row(1, tconst="", genres="Drama", num_votes="1")]
    output_dir = tmp_path / "out"
    data_dir = write_data_dir(
        tmp_path / "first", catalog_feed=feed, feed_updates=updates
    )
    refreshed_df = genre_votes.refresh_genre_mart(spark, data_dir, output_dir)
    assert collect_sorted_rows(refreshed_df) == [("Drama", 1, 21, 1)]

    updates_only_dir = write_data_dir(tmp_path / "second", feed_updates=updates)
    rerun_df = genre_votes.refresh_genre_mart(spark, updates_only_dir, output_dir)
    assert collect_sorted_rows(rerun_df) == [("Drama", 1, 21, 1)]
    assert collect_sorted_rows(genre_votes.rank_genre_mart(spark, output_dir)) == [
        ("Drama", 21, 1)
    ]
