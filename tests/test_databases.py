"""Tests for folder, table and JDBC targets, and for loads into a SQL database."""

from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from creditroll.plans.catalog.maintenance import import_catalog
from creditroll.plans.marts.genre_votes import (
    most_popular_genres_by_votes,
    rank_genre_mart,
)
from creditroll.plans.reports.rankings import top_worst_actors
from creditroll.schema import TABLES
from creditroll.sources import jdbc
from creditroll.sources.targets import SqlDatabase, open_target
from tests.support import (
    write_data_dir,
    make_feed_row,
    collect_sorted_rows,
    create_test_session,
)

jdbc_only = pytest.mark.parametrize("destination", ["jdbc"], indirect=True)


@pytest.fixture(params=["folder", "table", "jdbc"])
def destination(request, spark, tmp_path):
    """Return a session and a new, empty target. JDBC uses an in-memory database in Spark's JVM."""
    name = f"test_{uuid4().hex}"
    if request.param == "table":
        spark.sql(f"CREATE DATABASE {name}")
        return spark, f"table:{name}"
    if request.param == "jdbc":
        settings = {
            "spark.creditroll.jdbc.url": f"jdbc:derby:memory:{name};create=true",
            # Derby cannot compare the CLOB columns that Spark uses for strings.
            "spark.creditroll.jdbc.pushDownPredicate": "false",
        }
        return create_test_session(spark, settings), "jdbc"
    return spark, str(tmp_path / name)


def test_datamart_refresh_overwrites_existing_rows(destination, tmp_path):
    session, target = destination
    for genres in ("Old,Both", "Both,New"):
        feed = [make_feed_row(1, genres=genres, num_votes="5")]
        most_popular_genres_by_votes(
            session, write_data_dir(tmp_path, catalog_feed=feed), target
        )
    assert collect_sorted_rows(rank_genre_mart(session, target)) == [
        ("Both", 5, 1),
        ("New", 5, 2),
    ]


def test_jdbc_target_requires_url(spark):
    with pytest.raises(ValueError, match="spark.creditroll.jdbc.url"):
        open_target(spark, "jdbc")


@jdbc_only
def test_append_deduplicates_rows_staged_by_retried_task(destination, monkeypatch):
    database = open_target(*destination)
    database.create_catalog()
    original_write = SqlDatabase.write
    duplicate_flags = iter([True, False])

    def duplicate_first_write(self, name, df, mode):
        original_write(self, name, df.union(df) if next(duplicate_flags) else df, mode)

    monkeypatch.setattr(SqlDatabase, "write", duplicate_first_write)
    database.append_all(
        {"genres": database.spark.sql("SELECT 1L AS genre_id, 'War' AS name")}
    )
    assert collect_sorted_rows(database.read("genres"), "genre_id", "name") == [
        (1, "War")
    ]


@jdbc_only
@pytest.mark.parametrize(
    "name, rows",
    [
        ("genres", [(1, "War"), (1, "Noir")]),
        ("genres", [(1, "War"), (2, "War")]),
        ("genres", [(1, None)]),
        ("content_genre", [(1, 1), (1, 1)]),
        ("titles", [(1, "Of no content", None, None, None, None, False, 9)]),
    ],
)
def test_created_tables_reject_constraint_violations(destination, name, rows):
    database = open_target(*destination)
    database.create_catalog()
    with pytest.raises(Py4JJavaError, match="SQLIntegrityConstraintViolationException"):
        database.append_all(
            {name: database.spark.createDataFrame(rows, TABLES[name].schema)}
        )
