"""Streams across restarts, crashes and late deliveries."""

import pytest
from pyspark.errors import StreamingQueryException

from creditroll.jobs import TOPICS
from creditroll.plans.catalog import constraints
from creditroll.schema import FEED_HEADER, UPDATES_SCHEMA
from creditroll.sources import store
from creditroll.sources.store import TableStore
from creditroll.sources.tables import read_catalog
from creditroll.streaming import follow, live_loads, live_marts, monitors
from tests.support import (
    assert_matches_sql,
    write_data_dir,
    collect_sorted_rows,
    make_update_row,
    write_table,
)


def write_update_batch(landing_dir, *updates):
    write_table(
        landing_dir / f"day-{updates[0]['batch_no']}.parquet", UPDATES_SCHEMA, updates
    )


@pytest.mark.parametrize("job", TOPICS["Streams replayed from the archive"])
def test_a_crash_between_publishing_and_checkpointing_doubles_nothing(
    spark, awkward, tmp_path, monkeypatch, job
):
    def crash(tables, max_parts):
        raise OSError("Made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "compact", crash)
        job(spark, awkward, tmp_path)
    assert list(TableStore(spark, tmp_path).progress.values()) == [0]
    assert_matches_sql(job(spark, awkward, tmp_path), job.__name__, awkward)


def test_a_replay_takes_up_new_deliveries_and_moves_titles_between_genres(
    spark, tmp_path
):
    first = make_update_row(1, 1, hour=1, genres="Drama", num_votes="10")
    moved = make_update_row(2, 2, hour=5, genres="War,War", num_votes="7")
    late = make_update_row(3, 3, hour=2, genres="Drama", num_votes="99")
    marts = []
    for updates in ([first], [first], [first, moved, late]):
        data_dir = write_data_dir(tmp_path, feed_updates=updates)
        marts.append(
            collect_sorted_rows(
                live_marts.stream_genre_votes_mart(spark, data_dir, tmp_path / "out")
            )
        )
    assert marts == [[("Drama", 1, 10)], [("Drama", 1, 10)], [("War", 1, 7)]]


def test_the_next_movie_moves_up_when_one_falls_out_of_the_top_250(spark, tmp_path):
    movies = [
        (n, f"tt{n:03}", "movie", "Film", None, None, 5.0, 60_000) for n in range(251)
    ]
    folders = (
        tmp_path / "landing",
        write_data_dir(tmp_path, stored_contents=movies),
        tmp_path / "out",
    )

    def ends_after(update):
        write_update_batch(tmp_path / "landing", update)
        follow.follow_top250(spark, *folders).awaitTermination()
        published = TableStore(spark, tmp_path / "out").read(live_marts.TOP250_TABLE)
        ranking = dict(collect_sorted_rows(published, "rank", "tconst"))
        return ranking[1], ranking[250]

    rising = make_update_row(1, 1, 1, tconst="tt999", avg_rating="9", num_votes="50001")
    falling = make_update_row(
        2, 2, 2, tconst="tt999", avg_rating="9", num_votes="50000"
    )
    assert ends_after(rising) == ("tt999", "tt248")
    assert ends_after(falling) == ("tt000", "tt249")


def test_a_running_stream_alerts_once_for_a_movie_that_passes_twice(
    spark, empty, tmp_path
):
    landing_dir = tmp_path / "landing"
    arriving_dir = tmp_path / "arriving"
    landing_dir.mkdir()
    query = follow.follow_vote_alerts(
        spark, landing_dir, empty, tmp_path, "200 milliseconds"
    )
    try:
        for day, votes in enumerate(["50000", "50001", "3", "70000"], 1):
            write_update_batch(
                arriving_dir, make_update_row(day, day, None, num_votes=votes)
            )
            arriving_dir.rename(landing_dir / str(day))
            query.processAllAvailable()
    finally:
        query.stop()
    alerts = TableStore(spark, tmp_path).read(monitors.ALERTS_TABLE)
    assert collect_sorted_rows(alerts) == [("tt1", 2, 2, 50_001, None)]


def test_a_repeat_in_a_later_delivery_counts_once(spark, tmp_path):
    first = make_update_row(1, 1, hour=23.5)
    second = make_update_row(2, 2, hour=23.9, tconst=None)
    for delivery in ([first], [second, first]):
        write_update_batch(tmp_path / "landing", *delivery)
        follow.follow_hourly_stats(
            spark, tmp_path / "landing", tmp_path
        ).awaitTermination()
    hours = TableStore(spark, tmp_path).read(monitors.HOURLY_TABLE)
    assert collect_sorted_rows(hours, "updates", "bad_keys", "late_updates") == [
        (2, 1, 1)
    ]


def test_a_streamed_catalogue_keeps_its_constraints_and_its_first_values(
    spark, tmp_path
):
    deliveries = [
        [
            make_update_row(5, 1, 0, genres="Drama"),
            make_update_row(6, 1, 0, category="director"),
        ],
        [
            make_update_row(7, 2, 0, primary_title="Renamed"),
            make_update_row(8, 2, 0, nconst="nm2"),
        ],
    ]
    catalog_dir = write_data_dir(
        tmp_path, stored_persons=[(4, "nm1", "Stored", None, None)]
    )
    for delivery in deliveries:
        write_update_batch(tmp_path / "landing", *delivery)
        follow.follow_catalog_load(
            spark, tmp_path / "landing", catalog_dir
        ).awaitTermination()
    catalog = read_catalog(spark, catalog_dir)
    constraints.enforce_constraints(catalog)
    assert collect_sorted_rows(catalog["persons"], "nconst", "name") == [
        ("nm1", "Stored"),
        ("nm2", "Person"),
    ]
    assert collect_sorted_rows(catalog["contents"], "primary_title") == [("Film",)]
    assert catalog["person_content"].count() == 2


@pytest.mark.parametrize(
    "job",
    [
        job
        for job in TOPICS["Streams replayed from the archive"]
        if "csv" not in job.__name__
    ],
)
def test_a_restart_takes_a_late_delivery_and_rows_added_to_a_landed_one(
    spark, tmp_path, job
):
    def update(number, batch_no):
        figures = {"genres": "Drama", "avg_rating": "7", "num_votes": "60000"}
        return make_update_row(
            number, batch_no, number, tconst=f"tt{number}", **figures
        )

    early = [update(1, 1), update(5, 3)]
    job(
        spark,
        write_data_dir(tmp_path / "early", feed_updates=early),
        tmp_path / "out",
        lots=1,
    )
    complete = write_data_dir(
        tmp_path / "all", feed_updates=[*early, update(3, 2), update(2, 1)]
    )
    for _ in range(2):
        assert_matches_sql(
            job(spark, complete, tmp_path / "out", lots=1), job.__name__, complete
        )


def test_a_restart_takes_each_new_csv_file_once(spark, tmp_path):
    record = ",".join("tt1" if column == "tconst" else "" for column in FEED_HEADER)
    texts = [",".join(FEED_HEADER.values()), record, "cut,short"]
    names = ["a b+%20=.csv", "b.csv"]
    for run, known in enumerate([names[:1], names, names]):
        lines = [(name, text) for name in known for text in texts]
        numbered = [(number, *line) for number, line in enumerate(lines)]
        data_dir = write_data_dir(tmp_path / str(run), feed_lines=numbered)
        counts = live_loads.stream_csv_ingest(spark, data_dir, tmp_path / "out")
        assert collect_sorted_rows(counts) == [(name, 1, 1, 1) for name in known]


def test_a_long_running_stream_leaves_a_bounded_number_of_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "KEPT_VERSIONS", 2)
    landing_dir, arriving_dir, output_dir = (
        tmp_path / name for name in ("in", "arriving", "out")
    )
    landing_dir.mkdir()
    query = follow.follow_genre_votes(
        spark, landing_dir, output_dir, "100 milliseconds"
    )
    try:
        for day, genres in enumerate(["Drama", None, "War", "War,Noir", "Noir"], 1):
            write_update_batch(
                arriving_dir,
                make_update_row(day, day, day, genres=genres, num_votes=str(day)),
            )
            arriving_dir.rename(landing_dir / str(day))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        TableStore(spark, output_dir).read(live_marts.GENRE_TABLE)
    ) == [("Noir", 1, 5)]
    assert len(list(output_dir.glob(f"{live_marts.GENRE_TABLE}/part-*"))) == 2
    assert len(list(output_dir.glob("_manifests/*.json"))) == 2
