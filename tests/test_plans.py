"""Tests for the physical query plans generated for large inputs."""

import re

import pytest

from creditroll.operators.joins import lookup_join
from creditroll.plans.catalog.normalise import normalise_person_content
from creditroll.plans.ingest.staging import feed_prefix
from creditroll.plans.marts.genre_votes import genre_title_votes
from creditroll.plans.quality import cell_audits, profiles, row_audits
from creditroll.plans.reports import rankings
from creditroll.sources.tables import read_catalog
from tests.support import get_query_plan, create_test_session, get_test_data_dir


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_genre_mart_prunes_columns_and_avoids_sorting(large_scale, awkward):
    plan = get_query_plan(genre_title_votes(large_scale, awkward))
    assert get_scanned_columns(plan) == [{"line_no", "tconst", "genres", "num_votes"}]
    assert "Sort" not in plan and "partial_min_by" in plan


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    large_scale, awkward
):
    plan = get_query_plan(normalise_person_content(large_scale, awkward))
    assert plan.count("hashpartitioning") == 1 and "partial_max_by" in plan
    assert "StringStartsWith(tconst,tt)" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        rankings.movies_top250,
        rankings.top_worst_actors,
        rankings.top_directors_by_movies,
    ],
)
def test_top_n_rankings_avoid_global_sort_and_broadcast_only_salt_metadata(
    large_scale, awkward, job
):
    plan = get_query_plan(job(large_scale, awkward))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*: (.*)", plan)
    assert all(
        re.findall(r"(\w+)#", columns) == ["salt_key", "salt_ways"]
        for columns in broadcasts
    )
    assert len(broadcasts) == plan.count(") BroadcastExchange")


def test_filters_are_pushed_down_to_scans(large_scale, awkward):
    assert "GreaterThan(num_votes,50000)" in get_query_plan(
        rankings.movies_top250(large_scale, awkward)
    )
    assert "LessThanOrEqual(line_no," in get_query_plan(
        feed_prefix(large_scale, awkward, limit=10)
    )


def test_genre_rankings_apply_window_group_limit_before_shuffle(large_scale, awkward):
    plan = get_query_plan(rankings.top_movies_per_genre(large_scale, awkward))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        cell_audits.audit_not_null,
        cell_audits.audit_length,
        cell_audits.audit_cast,
        row_audits.audit_unique,
        row_audits.audit_incomplete_titles,
        profiles.approx_feed_profile,
        profiles.approx_heavy_keys,
    ],
)
def test_audits_scan_the_feed_once(large_scale, awkward, job):
    assert len(get_scanned_columns(get_query_plan(job(large_scale, awkward)))) == 1


def test_lookup_join_broadcasts_only_tables_below_threshold(spark):
    session = create_test_session(spark, {"spark.sql.autoBroadcastJoinThreshold": 5000})
    catalog = read_catalog(session, get_test_data_dir("sf0.01"))
    content_genre_df = catalog["content_genre"]
    assert "Broadcast" in get_query_plan(
        lookup_join(content_genre_df, catalog["genres"], "genre_id")
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(content_genre_df, catalog["contents"], "content_id")
    )


def test_uniqueness_audit_scales_partitions_with_feed_size(spark):
    def get_partition_count(scale):
        plan = get_query_plan(
            row_audits.audit_unique(
                spark, get_test_data_dir(scale), task_bytes=16 << 10
            )
        )
        return int(re.search(r"hashpartitioning\(part_0.*, (\d+)\)", plan)[1])

    original_conf = spark.conf.getAll
    assert get_partition_count("sf0.1") > 5 * get_partition_count("sf0.01")
    assert spark.conf.getAll == original_conf
