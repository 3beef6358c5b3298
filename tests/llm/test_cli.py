"""Tests for the corpus jobs' command-line interface."""

from creditroll import cli
from creditroll.llm.__main__ import TOPICS
from tests.support import get_test_data_dir, read_table_rows


def test_corpus_job_saves_result(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    output_dir = str(tmp_path / "marks")
    cli.main(["document_fingerprints", data_dir, "--save", output_dir], TOPICS)
    assert spark.read.parquet(output_dir).count() == len(
        read_table_rows(data_dir, "documents")
    )
