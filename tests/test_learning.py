"""Tests that evaluate the models on held-out titles and synthetic cases. All names are fictional."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from creditroll.learning import casting
from creditroll.learning.casting import evaluate_cast_recommendations, recommend_cast
from creditroll.learning.genre_model import (
    GenreModel,
    predict_title_genre,
    extract_title_features,
)
from creditroll.learning.rating_model import RatingModel, predict_title_rating
from creditroll.learning.segments import cluster_persons_by_genre
from creditroll.runtime.scratch import materialise
from creditroll.sources.tables import read_catalog
from tests import samples
from tests.support import (
    make_credit_rows,
    write_data_dir,
    collect_sorted_rows,
    get_test_data_dir,
    read_table_rows,
)


def get_held_out_ids(tables):
    return {row[0] for row in tables["stored_contents"] if row[1].endswith(("0", "5"))}


def test_rating_model_beats_mean_baseline_and_matches_after_reload(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    predictions = (
        predict_title_rating(spark, data_dir, tmp_path).toPandas().set_index("tconst")
    )
    assert len(predictions) == len(read_table_rows(data_dir, "stored_contents"))
    assert predictions.predicted_rating.between(1, 10).all()
    test = predictions[predictions.split == "test"]
    train_mean = predictions[predictions.split == "train"].average_rating.mean()
    rmse, baseline_rmse = (
        np.sqrt(((predicted - test.average_rating) ** 2).mean())
        for predicted in (test.predicted_rating, train_mean)
    )
    assert rmse <= 0.95 * baseline_rmse
    metrics = spark.read.parquet(f"{tmp_path}/rating_evaluation").first()
    assert tuple(metrics) == pytest.approx((len(test), rmse, baseline_rmse))

    model = RatingModel.load(spark, f"{tmp_path}/rating_model")
    reloaded_predictions = collect_sorted_rows(
        model.predict(read_catalog(spark, data_dir)), "tconst", "predicted_rating"
    )
    assert list(map(dict(reloaded_predictions).get, test.index)) == pytest.approx(
        list(test.predicted_rating)
    )


def test_held_out_ratings_do_not_leak_into_predictions(large_scale, awkward, tmp_path):
    tables = samples.generate_edge_case_tables()
    held_out_ids = get_held_out_ids(tables)
    tables["stored_contents"] = [
        (*row[:6], 3.3, row[7]) if row[0] in held_out_ids else row
        for row in tables["stored_contents"]
    ]
    before, after = (
        dict(
            collect_sorted_rows(
                predict_title_rating(large_scale, data_dir),
                "tconst",
                "predicted_rating",
            )
        )
        for data_dir in (awkward, write_data_dir(tmp_path, **tables))
    )
    assert len(before) == 40 and before == after


def test_genre_model_beats_most_frequent_baseline_and_matches_after_reload(
    spark, tmp_path
):
    data_dir = get_test_data_dir("sf0.01")
    genre_names = {
        row["genre_id"]: row["name"]
        for row in read_table_rows(data_dir, "stored_genres")
    }
    tconst_by_id = {
        row["content_id"]: row["tconst"]
        for row in read_table_rows(data_dir, "stored_contents")
    }
    genres = defaultdict(set)
    for link in read_table_rows(data_dir, "stored_content_genre"):
        if link["genre_id"] in genre_names:
            genres[tconst_by_id.get(link["content_id"])].add(
                genre_names[link["genre_id"]]
            )

    predictions = collect_sorted_rows(predict_title_genre(spark, data_dir, tmp_path))
    assert sorted(tconst for tconst, _, _ in predictions) == sorted(
        tconst_by_id.values()
    )
    assert all(
        (split == "unlabelled") == (not genres[tconst])
        for tconst, split, _ in predictions
    )
    train_counts = Counter(
        genre
        for key, split, _ in predictions
        if split == "train"
        for genre in genres[key]
    )
    test = [
        (predicted, genres[tconst])
        for tconst, split, predicted in predictions
        if split == "test"
    ]
    hit_rate = np.mean([predicted in labels for predicted, labels in test])
    baseline = np.mean(
        [max(train_counts, key=train_counts.get) in labels for _, labels in test]
    )
    assert hit_rate >= baseline + 0.03
    metrics = spark.read.parquet(f"{tmp_path}/genre_evaluation").first()
    assert tuple(metrics) == pytest.approx((len(test), hit_rate, baseline))

    catalog = read_catalog(spark, data_dir)
    model = GenreModel.load(spark, f"{tmp_path}/genre_model")
    reloaded_df = model.predict(catalog["contents"], extract_title_features(catalog))
    assert collect_sorted_rows(reloaded_df, "tconst", "predicted_genre") == [
        (key, predicted) for key, _, predicted in predictions
    ]


def test_held_out_genres_do_not_leak_into_predictions(large_scale, awkward, tmp_path):
    tables = samples.generate_edge_case_tables()
    held_out_ids = get_held_out_ids(tables)
    train_links = [
        link for link in tables["stored_content_genre"] if link[0] not in held_out_ids
    ]
    tables["stored_content_genre"] = train_links + [
        (content_id, 7) for content_id in held_out_ids
    ]
    before, after = (
        dict(
            collect_sorted_rows(
                predict_title_genre(large_scale, data_dir), "tconst", "predicted_genre"
            )
        )
        for data_dir in (awkward, write_data_dir(tmp_path, **tables))
    )
    assert len(before) == 40 and None not in before.values() and before == after


def test_models_return_defaults_without_training_data(spark, tmp_path):
    held_out_title = (1, "tt5", "movie", "Alone", None, None, 7.0, 0)
    data_dir = write_data_dir(tmp_path, stored_contents=[held_out_title])
    assert collect_sorted_rows(predict_title_rating(spark, data_dir)) == [
        ("tt5", "test", 7.0, 5.5)
    ]
    assert collect_sorted_rows(predict_title_genre(spark, data_dir)) == [
        ("tt5", "unlabelled", None)
    ]


def test_clusters_are_compact_and_centroid_distances_match_reference(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    genres = defaultdict(list)
    genre_counts = defaultdict(Counter)
    for link in read_table_rows(data_dir, "stored_content_genre"):
        genres[link["content_id"]].append(link["genre_id"])
    for credit in read_table_rows(data_dir, "stored_person_content"):
        if credit["content_id"] in genres:
            genre_counts[credit["person_id"]].update(genres[credit["content_id"]])

    assignments = cluster_persons_by_genre(spark, data_dir, tmp_path).toPandas()
    assert sorted(assignments.person_id) == sorted(genre_counts) and set(
        assignments.cluster_id
    ) == set(range(8))
    genre_ids = sorted(set().union(*genres.values()))
    counts = np.array(
        [
            [genre_counts[person][genre] for genre in genre_ids]
            for person in assignments.person_id
        ]
    )
    assert list(assignments.genre_links) == list(counts.sum(axis=1))

    shares = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [shares[assignments.cluster_id == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.cluster_id]
    assert np.allclose(assignments.distance, assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.9
    assert (assigned_distances**2).sum() <= 0.8 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    saved_profiles = spark.read.parquet(f"{tmp_path}/segment_profiles").toPandas()
    saved_centroids = saved_profiles.pivot(
        index="cluster_id", columns="genre_id", values="mean_share"
    )
    assert np.allclose(saved_centroids.reindex(columns=genre_ids).fillna(0), centroids)


def test_clustering_handles_high_cardinality_genre_ids(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        stored_person_content=make_credit_rows(
            (person, person % 8) for person in range(24)
        ),
        stored_content_genre=[(genre % 8, genre * 2**33) for genre in range(12_000)],
    )
    assignments = collect_sorted_rows(cluster_persons_by_genre(spark, data_dir))
    assert len({(person % 8, cluster) for person, _, cluster, _ in assignments}) == 8
    assert {cluster for _, _, cluster, _ in assignments} == set(range(8))
    assert all(
        link_count == 1_500 and distance < 1e-12
        for _, link_count, _, distance in assignments
    )


@pytest.mark.parametrize("profiles", [3, 8])
def test_rare_profiles_get_separate_clusters_when_k_is_large_enough(
    spark, tmp_path, profiles
):
    edges = [(person, person if person < profiles else 0) for person in range(500)]
    data_dir = write_data_dir(
        tmp_path,
        stored_person_content=make_credit_rows(edges),
        stored_content_genre=[(n, n) for n in range(profiles)],
    )
    assignments = collect_sorted_rows(
        cluster_persons_by_genre(spark, data_dir), "cluster_id", "distance"
    )
    assert len(set(assignments)) == profiles and {
        distance for _, distance in assignments
    } == {0}


def test_recommendations_beat_both_baselines_at_same_top_k(spark):
    evaluation_df = evaluate_cast_recommendations(spark, get_test_data_dir("sf0.01"))
    hit_rates = dict(collect_sorted_rows(evaluation_df, "method", "hit_rate"))
    assert hit_rates["circles"] > 2 * hit_rates["busiest_performers"]
    assert hit_rates["circles"] > hit_rates["past_partners"]
    ((director_count, recommendation_count),) = set(
        collect_sorted_rows(evaluation_df, "directors", "recommendations")
    )
    assert recommendation_count == 10 * director_count
    coverage = dict(collect_sorted_rows(evaluation_df, "method", "coverage"))
    assert (
        0
        < coverage["past_partners"]
        <= coverage["circles"]
        < coverage["busiest_performers"]
    )


def test_recommendations_match_exhaustive_scoring_for_large_cast(spark, monkeypatch):
    # Everyone is credited on title 0. 30 to 35 have the most credits, but their community has no director.
    titles = {
        1: [0, 1],
        2: [0],
        20: [0],
        21: [0],
        22: [0],
        23: [0],
        28: [0, 2],
        29: [0, 2, 3],
    }
    titles |= dict.fromkeys(range(30, 36), [0, 4, 5, 6])
    title_communities = {0: 0, 1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 2}
    person_communities = {person: 1 if person < 30 else 2 for person in titles}
    community_dfs = (
        spark.createDataFrame(
            list(person_communities.items()), "person_id long, community_id long"
        ),
        spark.createDataFrame(
            list(title_communities.items()), "content_id long, community_id long"
        ),
    )
    monkeypatch.setattr(
        casting, "find_communities", lambda _: map(materialise, community_dfs)
    )

    def score(director, performer):
        community = person_communities[performer]
        directed_count = len(titles[director])
        director_credits, performer_credits = (
            sum(title_communities[t] == community for t in titles[p])
            for p in (director, performer)
        )
        prior_rate = (
            director_credits
            / directed_count
            * performer_credits
            / Counter(title_communities.values())[community]
        )
        return (0.5 + 10 * prior_rate) / (directed_count + 10)

    expected = []
    for director in (1, 2):
        top_candidates = sorted(
            (-score(director, person), person) for person in titles if person > 2
        )[:2]
        for rank, (negated_score, person) in enumerate(top_candidates, 1):
            expected.append((director, rank, person, 1, pytest.approx(-negated_score)))
    rows = [
        (person, title, person <= 2, person > 2)
        for person in titles
        for title in titles[person]
    ]
    schema = "person_id long, content_id long, directs boolean, performs boolean"
    recommendations_df = casting.likely_cast(
        materialise(spark.createDataFrame(rows, schema)), 2
    )
    actual = recommendations_df.select(
        "director_id", "rank", "performer_id", "castings", "score"
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_only_casts_exceeding_candidate_limit_are_ranked(spark, monkeypatch):
    casts = {1: range(10, 13), 2: range(10, 15)}
    rows = [
        (person, title, person < 10, person >= 10)
        for title in casts
        for person in (title, *casts[title])
    ]
    original_top_per_group = casting.top_per_group
    ranked_titles = set()

    def spy_top_per_group(df, partition_columns, *order_and_limit):
        if "content_id" in partition_columns:
            ranked_titles.update(collect_sorted_rows(df, "content_id"))
        return original_top_per_group(df, partition_columns, *order_and_limit)

    monkeypatch.setattr(casting, "top_per_group", spy_top_per_group)
    schema = "person_id long, content_id long, directs boolean, performs boolean"
    recommendations_df = casting.likely_cast(
        materialise(spark.createDataFrame(rows, schema)), 2
    )
    assert collect_sorted_rows(recommendations_df, "director_id", "castings") == [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
    ]
    assert ranked_titles == {(2,)}


def test_evaluation_scores_only_directors_in_test_set(spark, tmp_path, monkeypatch):
    # Title 5 is held out, so director 1 is in the test set and director 2 is not.
    roles = [(1, 1, 3), (10, 1, 1), (2, 2, 3), (11, 2, 1), (1, 5, 3), (10, 5, 1)]
    data_dir = write_data_dir(
        tmp_path,
        stored_person_content=[(*role, None, None, False) for role in roles],
        stored_professions=[(1, "actor"), (3, "director")],
        stored_persons=[(n, f"nm{n}", "Name", None, None) for n in (1, 2, 10, 11)],
        stored_contents=[
            (n, f"tt{n}", "movie", "Film", None, None, None, 0) for n in (1, 2, 5)
        ],
    )
    original_scored_cast = casting._scored_cast
    scored_directors = set()

    def spy_scored_cast(*args):
        scored_df = original_scored_cast(*args)
        scored_directors.update(collect_sorted_rows(scored_df, "director_id"))
        return scored_df

    monkeypatch.setattr(casting, "_scored_cast", spy_scored_cast)
    evaluation_df = evaluate_cast_recommendations(spark, data_dir)
    assert (
        collect_sorted_rows(evaluation_df, "directors", "recommendations", "hits")
        == [(1, 2, 1)] * 3
    )
    assert scored_directors == {(1,)}


def test_cold_start_directors_get_recommendations(spark, tmp_path):
    roles = [(1, 1, 3), (10, 1, 1), (2, 2, 3), (11, 3, 1), (11, 4, 1)]
    data_dir = write_data_dir(
        tmp_path,
        stored_person_content=[(*role, None, None, False) for role in roles],
        stored_professions=[(1, "actor"), (3, "director")],
        stored_persons=[(n, f"nm{n}", "Name", None, None) for n in (1, 2, 10, 11)],
        stored_contents=[
            (n, f"tt{n}", "movie", "Film", None, None, None, 0) for n in range(5)
        ],
    )
    recommendations = collect_sorted_rows(
        recommend_cast(spark, data_dir), "director_nconst", "rank", "performer_nconst"
    )
    assert recommendations == [
        ("nm1", 1, "nm10"),
        ("nm2", 1, "nm11"),
        ("nm2", 2, "nm10"),
    ]


def test_recommendations_rank_frequent_collaborator_first_and_stay_within_community(
    large_scale, tmp_path
):
    credits = []
    for base_id, film in product((100, 200), range(1, 5)):
        director, regular, guest, deleted = (
            base_id,
            base_id + 9,
            base_id + film,
            base_id + 50,
        )
        roles = {director: 3, regular: 1, guest: 1, deleted: 1}
        credits += [
            (person, base_id + film, role, None, None, False)
            for person, role in roles.items()
        ]
    ids = [*range(100, 110), *range(200, 210)]
    data_dir = write_data_dir(
        tmp_path,
        stored_person_content=credits,
        stored_professions=[(1, "actor"), (3, "director")],
        stored_persons=[(n, f"nm{n}", "Same Name", None, None) for n in ids],
        stored_contents=[
            (n, f"tt{n}", "movie", "Film", None, None, None, 0) for n in ids
        ],
    )
    columns = ("rank", "director_nconst", "performer_nconst")
    recommendations = collect_sorted_rows(
        recommend_cast(large_scale, data_dir), *columns
    )
    assert recommendations[:2] == [(1, "nm100", "nm109"), (1, "nm200", "nm209")]
    assert len(recommendations) > 2 and all(
        director[:4] == performer[:4] for _, director, performer in recommendations
    )
