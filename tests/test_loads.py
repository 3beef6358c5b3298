"""Tests for catalog loads: output rows, surrogate keys, atomicity, idempotency and recovery."""

from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from creditroll import sql_specs
from creditroll.plans.catalog import chunked, constraints, increments, loads
from creditroll.plans.catalog.maintenance import prune_orphaned_links
from creditroll.plans.ingest.staging import feed_prefix
from creditroll.plans.quality.link_audits import audit_catalog_constraints
from creditroll.schema import TABLES
from creditroll.sources.store import TableStore
from creditroll.sources.tables import read_catalog, read_feed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_data_dir,
    collect_sorted_rows,
    run_sql,
    create_test_session,
    get_test_data_dir,
    read_table_rows,
)

# Queries that join each output table back to its natural keys, keyed by the SQL spec to match.
NATURAL_KEY_QUERIES = {
    "normalise_contents": "SELECT * FROM {contents}",
    "normalise_persons": "SELECT * FROM {persons}",
    "normalise_titles": "SELECT tconst, t.* FROM {titles} t JOIN {contents} USING (content_id)",
    "normalise_content_genre": """
        SELECT tconst, name AS genre
        FROM {content_genre} JOIN {contents} USING (content_id) JOIN {genres} USING (genre_id)""",
    "normalise_person_profession": """
        SELECT nconst, p.name AS profession FROM {person_profession}
        JOIN {persons} USING (person_id) JOIN {professions} p USING (profession_id)""",
    "normalise_person_content": """
        SELECT *, p.name AS profession FROM {person_content}
        JOIN {persons} USING (person_id) JOIN {contents} USING (content_id)
        JOIN {professions} p ON profession_id = person_profession_id""",
}


def assert_catalog_matches_feed(spark, catalog_dir, data_dir):
    catalog = read_catalog(spark, catalog_dir)
    for name, query in NATURAL_KEY_QUERIES.items():
        spec_query = (
            f"SELECT COLUMNS(lambda c: c <> 'line_no') FROM ({sql_specs.load(name)})"
        )
        columns, expected = run_sql(data_dir, spec_query)
        actual_df = spark.sql(query, **{table: catalog[table] for table in TABLES})
        assert_same_rows(collect_sorted_rows(actual_df, *dict(columns)), expected)


def collect_catalog_rows(catalog):
    return {name: set(map(repr, collect_sorted_rows(catalog[name]))) for name in TABLES}


def test_rebuild_recovers_from_task_failures(large_scale, awkward, tmp_path):
    @F.udf("boolean")
    def fail_first_attempt(line_no):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(f"Made-up failure at line {line_no}")
        return True

    loads.rebuild_from_feed(
        read_feed(large_scale, awkward).filter(fail_first_attempt("line_no")), tmp_path
    )
    assert_catalog_matches_feed(large_scale, tmp_path, awkward)


def test_merge_preserves_existing_rows_and_is_idempotent(spark, awkward, tmp_path):
    loads.load_feed_into_catalog(spark, awkward, tmp_path)
    existing = read_catalog(spark, awkward)
    merged = read_catalog(spark, tmp_path)
    before = collect_catalog_rows(existing)
    after = collect_catalog_rows(merged)
    assert all(before[name] < after[name] for name in TABLES)
    # Orphaned links remain, so no new row reused a deleted row's id. There are no new violations.
    assert collect_sorted_rows(
        constraints.find_violations(merged)
    ) == collect_sorted_rows(constraints.find_violations(existing))

    rerun_df = loads.load_feed_into_catalog(spark, awkward, tmp_path)
    assert set(collect_sorted_rows(rerun_df, "rows_inserted")) == {(0,)}
    _, expected_rejects = run_sql(
        awkward, f"SELECT line_no, reason FROM ({sql_specs.load('feed_rejects')})"
    )
    assert (
        collect_sorted_rows(
            TableStore(spark, tmp_path).read("rejects"), "line_no", "reason"
        )
        == expected_rejects
    )


def test_merges_small_batch_into_large_catalog(spark, tmp_path):
    stored_tables = {
        f"stored_{name}": read_table_rows(get_test_data_dir("sf0.01"), f"stored_{name}")
        for name in TABLES
    }
    feed_batch = read_table_rows(get_test_data_dir("sf0.01"), "catalog_feed")[:150]
    data_dir = write_data_dir(tmp_path, catalog_feed=feed_batch, **stored_tables)
    session = create_test_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 30_000}
    )
    counts_df = loads.load_feed_into_catalog(session, data_dir)
    assert_matches_sql(counts_df, "load_feed_into_catalog", data_dir)


@pytest.mark.parametrize("job", [chunked.chunked_catalog_load, feed_prefix])
def test_large_feed_is_chunked_at_100_000_rows(spark, job):
    assert_matches_sql(
        job(spark, get_test_data_dir("sf0.1")), job.__name__, get_test_data_dir("sf0.1")
    )


def test_content_insert_assigns_ids_above_existing_max_and_is_idempotent(
    spark, awkward, tmp_path
):
    merged_df = increments.insert_absent_contents(spark, awkward, tmp_path)
    assert_matches_sql(merged_df.drop("content_id"), "merged_contents", awkward)
    existing_ids = {
        row["tconst"]: row["content_id"]
        for row in read_table_rows(awkward, "stored_contents")
    }
    ids = dict(collect_sorted_rows(merged_df, "tconst", "content_id"))
    assert existing_ids.items() < ids.items() and len(set(ids.values())) == len(ids)
    assert all(
        ids[tconst] > max(existing_ids.values())
        for tconst in ids.keys() - existing_ids.keys()
    )

    rerun_df = increments.insert_absent_contents(spark, awkward, tmp_path)
    assert (
        dict(
            collect_sorted_rows(rerun_df.filter("NOT inserted"), "tconst", "content_id")
        )
        == ids
    )
    assert rerun_df.count() == len(ids)


def test_title_insert_is_idempotent(spark, awkward, tmp_path):
    inserted_count = increments.insert_absent_titles(spark, awkward, tmp_path).count()
    assert increments.insert_absent_titles(spark, awkward, tmp_path).count() == 0
    ids = collect_sorted_rows(TableStore(spark, tmp_path).read("titles"), "title_id")
    assert (
        len(set(ids))
        == len(ids)
        == inserted_count + len(read_table_rows(awkward, "stored_titles"))
    )


def test_extending_dimensions_preserves_existing_ids(spark, awkward, tmp_path):
    extended_df = increments.extend_dimensions(spark, awkward, tmp_path)
    assert_matches_sql(extended_df.drop("id"), "merged_dimension_names", awkward)
    rows = collect_sorted_rows(extended_df)
    for dimension in ("genre", "profession"):
        existing = {
            tuple(row.values())
            for row in read_table_rows(awkward, f"stored_{dimension}s")
        }
        merged = {
            (row_id, name)
            for row_dimension, name, row_id, _ in rows
            if row_dimension == dimension
        }
        assert existing < merged and len(dict(merged)) == len(merged)
        assert min(merged - existing)[0] > max(existing)[0]

    rerun_df = increments.extend_dimensions(spark, awkward, tmp_path)
    assert_same_rows(collect_sorted_rows(rerun_df), [(*row[:3], False) for row in rows])


def test_person_ids_are_stable_and_do_not_collide_with_orphaned_links(
    any_scale, awkward, tmp_path
):
    assigned_df = increments.assign_person_ids(any_scale, awkward, tmp_path)
    assert_matches_sql(assigned_df.drop("person_id"), "merged_person_keys", awkward)
    max_linked_id = max(
        row["person_id"] for row in read_table_rows(awkward, "stored_person_content")
    )
    ids = collect_sorted_rows(assigned_df)
    assert all(
        new_id == old_id if old_id else new_id > max_linked_id
        for _, old_id, new_id in ids
    )
    assert len({new_id for _, _, new_id in ids}) == len(ids)
    assert (
        collect_sorted_rows(increments.assign_person_ids(any_scale, awkward, tmp_path))
        == ids
    )


def test_audit_counts_each_type_of_constraint_violation(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        stored_genres=[(1, "Drama"), (2, "Drama"), (3, "War"), (3, "Noir"), (4, None)],
        stored_titles=[
            (1, "Name", None, "US", None, "first", False, 9),
            (2, "Name", "None", "US", None, "second", False, 9),
        ],
    )
    assert collect_sorted_rows(audit_catalog_constraints(spark, data_dir)) == [
        ("contents", "linked_id", 1, 2),
        ("genres", "not_null", 1, 1),
        ("genres", "unique_id", 1, 2),
        ("genres", "unique_key", 1, 2),
        ("titles", "unique_key", 1, 2),
    ]


def test_pruned_catalog_satisfies_all_constraints(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    assert not audit_catalog_constraints(spark, data_dir).isEmpty()
    prune_orphaned_links(spark, data_dir, tmp_path)
    assert audit_catalog_constraints(spark, tmp_path).isEmpty()
