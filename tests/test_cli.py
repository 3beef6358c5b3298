"""Tests for the command-line interface."""

import pytest

from creditroll import cli
from creditroll.jobs import JOBS
from creditroll.schema import UPDATES_SCHEMA
from creditroll.sources.store import TableStore
from creditroll.streaming.live_marts import GENRE_TABLE
from tests.support import (
    collect_sorted_rows,
    get_test_data_dir,
    make_update_row,
    write_table,
)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_parses_typed_options_and_saves_result(spark, tmp_path):
    output_path = str(tmp_path / "best")
    cli.main(
        [
            "movies_top250",
            get_test_data_dir("sf0.001"),
            "--limit",
            "3",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "rank") == [
        (1,),
        (2,),
        (3,),
    ]


def test_stream_without_trigger_interval_processes_available_data_and_stops(
    spark, tmp_path
):
    update = make_update_row(1, 1, 0, genres="Drama", num_votes="5")
    write_table(tmp_path / "landing" / "day-1.parquet", UPDATES_SCHEMA, [update])
    cli.main(["follow_genre_votes", str(tmp_path / "landing"), str(tmp_path / "out")])
    assert collect_sorted_rows(
        TableStore(spark, tmp_path / "out").read(GENRE_TABLE)
    ) == [("Drama", 1, 5)]
