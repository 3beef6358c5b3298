"""Tests for title matching, crew similarity and entity resolution. All names are fictional."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from creditroll.operators import overlap
from creditroll.plans.matching.crews import similar_titles_by_crew
from creditroll.plans.matching.duplicates import near_duplicate_titles
from creditroll.plans.matching.identities import resolve_person_identities
from creditroll.plans.matching.partners import frequent_collaborators
from creditroll.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    make_credit_rows,
    write_data_dir,
    collect_sorted_rows,
)


def generate_test_names():
    """Generate titles covering sequels, typos, duplicates, long names and a common prefix."""
    rng = Random(5)

    def random_string(length):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäя🎬 ", k=length))

    names = ["", "ab", "AB", "aaa", "aaaa"]
    for length in [*range(10, 50), 2500]:
        name = random_string(length)
        names += [name, name.upper(), f"{name} 2", name[:5] + name[6:]]
    return names + [
        f"the long running evening show, part {n}" for n in range(0, 300, 7)
    ]


def test_near_duplicates_have_no_false_positives_and_high_recall(any_scale, tmp_path):
    titles = generate_test_names()
    counts = Counter(title.lower() for title in titles)
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)} for name in counts
    }
    expected_pairs = {
        (a, b): (pytest.approx(jaccard), counts[a], counts[b])
        for a, b in combinations(sorted(filter(trigrams.get, trigrams)), 2)
        if (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= 0.8
    }
    contents = [
        (n, f"tt{n}", "movie", name, None, None, None, 0)
        for n, name in enumerate(titles)
    ]
    data_dir = write_data_dir(tmp_path, stored_contents=contents)

    actual = collect_sorted_rows(near_duplicate_titles(any_scale, data_dir))
    assert all(row[2:] == expected_pairs[row[:2]] for row in actual)
    assert len(actual) == len({row[:2] for row in actual}) >= 0.97 * len(expected_pairs)


def test_crew_similarity_matches_sql_with_skewed_person_keys(large_scale, tmp_path):
    rng = Random(6)
    edges = [(person, episode) for episode in range(30) for person in (1, 2, 3)]
    for title in range(30, 200):
        crew = rng.sample(range(1, 13), rng.randint(1, 9 if title < 185 else 12))
        crew += rng.sample(range(13, 150), rng.randint(0, 2))
        edges += [(person, title) for person in crew]
    data_dir = write_data_dir(tmp_path, stored_person_content=make_credit_rows(edges))
    similar_df = similar_titles_by_crew(large_scale, data_dir)
    assert_matches_sql(similar_df, "similar_titles_by_crew", data_dir)


def test_crew_similarity_avoids_joining_on_low_cardinality_person_keys(
    spark, tmp_path, monkeypatch
):
    rng = Random(7)
    index_row_counts = []
    original_prefix_matches = overlap._prefix_matches

    def prefix_matches_spy(index, *args):
        index_row_counts.append(index.count())
        return original_prefix_matches(index, *args)

    monkeypatch.setattr(overlap, "_prefix_matches", prefix_matches_spy)
    edges = [
        (person, title) for title in range(2_000) for person in rng.sample(range(60), 8)
    ]
    data_dir = write_data_dir(tmp_path, stored_person_content=make_credit_rows(edges))
    assert_matches_sql(
        similar_titles_by_crew(spark, data_dir), "similar_titles_by_crew", data_dir
    )
    assert index_row_counts == [0]


def test_frequent_collaborators_counts_large_crews_without_join_explosion(
    spark, tmp_path
):
    """A self-join on either crew would produce more than a billion rows."""
    edges = [(person, series) for person in range(50_000) for series in (1, 2)] + [
        (7, 3),
        (8, 3),
    ]
    data_dir = write_data_dir(tmp_path, stored_person_content=make_credit_rows(edges))
    assert collect_sorted_rows(frequent_collaborators(spark, data_dir)) == [
        (7, 8, 3, 1.0)
    ]


def test_entity_resolution_merges_duplicates_but_not_distinct_people_with_same_name(
    any_scale, tmp_path
):
    people = {
        1: ("Mira Solvang", 1950, None),
        2: (" MÍRA  solvang", 1950, 2001),
        3: ("Mira Slovang", 1950, None),
        4: ("Mira Solvang", 1987, None),
        5: ("Tobbe Quarn", None, None),
        6: ("Tobbe Quarn", 1960, None),
        7: ("Tobbe Quarn", None, None),
        8: ("Someone Else", 1950, None),
        9: (" ", 1950, None),
    }
    edges = [
        (2, 1),
        (2, 2),
        (1, 1),
        (3, 3),
        (4, 1),
        (5, 4),
        (6, 5),
        (8, 4),
        (8, 5),
        (7, 6),
    ]
    data_dir = write_data_dir(
        tmp_path,
        stored_persons=[(n, f"nm{n}", *person) for n, person in people.items()],
        stored_person_content=make_credit_rows(edges),
        stored_person_profession=[(n, 1) for n in people],
    )
    identities_df = resolve_person_identities(any_scale, data_dir, tmp_path / "out")
    canonical_ids = dict(collect_sorted_rows(identities_df, "person_id", "identity_id"))
    assert canonical_ids == {1: 2, 2: 2, 3: 2, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}

    store = TableStore(any_scale, tmp_path / "out")
    assert (5, "nm5", "Tobbe Quarn", 1960, None) in collect_sorted_rows(
        store.read("persons")
    )
    expected_credits = sorted(
        {(canonical_ids[person], content) for person, content in edges}
    )
    assert (
        collect_sorted_rows(store.read("person_content"), "person_id", "content_id")
        == expected_credits
    )


@pytest.mark.parametrize("namesake_id", [1, 9])
def test_entity_resolution_is_independent_of_id_order(spark, tmp_path, namesake_id):
    lifespans = {2: (1950, 2001), 3: (None, 2001), namesake_id: (1900, 1970)}
    data_dir = write_data_dir(
        tmp_path,
        stored_persons=[
            (n, f"nm{n}", "Mira Solvang", *years) for n, years in lifespans.items()
        ],
        stored_person_profession=[(n, 1) for n in lifespans],
    )
    canonical_ids = collect_sorted_rows(
        resolve_person_identities(spark, data_dir), "person_id", "identity_id"
    )
    assert dict(canonical_ids) == {2: 2, 3: 2, namesake_id: namesake_id}


def test_large_crews_prolific_colleagues_and_shared_title_do_not_cause_false_merges(
    spark, tmp_path
):
    names = ["Mira Solvang"] * 2 + ["Tobbe Quarn"] * 2 + ["Ilse Varnhold"] * 2
    large_crew_edges = [
        (0, 1),
        (1, 2),
        *((person, n) for person in range(100, 3100) for n in (1, 2)),
    ]
    prolific_colleague_edges = [
        (2, 10),
        (3, 11),
        *((50, title) for title in range(10, 400)),
    ]
    shared_title_edges = [(4, 500), (5, 500), (60, 500)]
    data_dir = write_data_dir(
        tmp_path,
        stored_persons=[
            (n, f"nm{n}", name, None, None) for n, name in enumerate(names)
        ],
        stored_person_content=make_credit_rows(
            large_crew_edges + prolific_colleague_edges + shared_title_edges
        ),
        stored_person_profession=[(n, 1) for n in range(len(names))],
    )
    assert (
        collect_sorted_rows(
            resolve_person_identities(spark, data_dir), "identity_records"
        )
        == [(1,)] * 6
    )
