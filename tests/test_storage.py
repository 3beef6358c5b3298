"""Tests for table publishing and scratch storage."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from creditroll.plans.catalog.maintenance import compact_tables
from creditroll.runtime import scratch
from creditroll.runtime.session import run_concurrently
from creditroll.sources.store import KEPT_VERSIONS, TableStore
from tests.support import collect_sorted_rows


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_publish_commits_tables_and_progress_atomically(spark, tmp_path):
    with TableStore(spark, tmp_path).publish(step=1) as txn:
        txn.append("a", spark.range(1))
        txn.append("b", spark.range(2))
        assert "a" not in TableStore(spark, tmp_path)
    store = TableStore(spark, tmp_path)
    assert (store.read("a").count(), store.read("b").count(), store.progress) == (
        1,
        2,
        {"step": 1},
    )


def test_failed_transaction_rolls_back_without_orphan_files(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.publish() as txn:
        txn.append("a", spark.range(1))
    with pytest.raises(OSError), store.publish() as txn:
        txn.replace("a", spark.range(5))
        raise OSError
    assert collect_sorted_rows(TableStore(spark, tmp_path).read("a")) == [(0,)]
    assert store.superseded_folders() == []


def test_stale_writer_fails_with_commit_conflict(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    with first_writer.publish(writer="first"):
        pass
    with pytest.raises(FileExistsError), second_writer.publish(writer="second"):
        pass
    assert TableStore(spark, tmp_path).progress == {"writer": "first"}


def test_compaction_keeps_all_rows_and_columns(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for df in (
        spark.sql("SELECT 1L AS id, 7 AS batch_no"),
        spark.sql("SELECT 2L AS id"),
    ):
        with store.publish() as txn:
            txn.append("a", df)
    superseded_folders = collect_sorted_rows(compact_tables(spark, tmp_path))
    assert len(superseded_folders) == 2 and all(
        Path(folder).exists() for (folder,) in superseded_folders
    )
    assert collect_sorted_rows(TableStore(spark, tmp_path).read("a")) == [
        (1, 7),
        (2, None),
    ]


def test_streaming_compaction_does_not_rewrite_largest_part(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.publish() as txn:
        large_part_df = txn.append("a", spark.range(100))
        txn.append("a", spark.range(100, 101))
        txn.append("a", spark.range(101, 102))
    store.compact(max_parts=2)
    assert len(store.tables["a"]["parts"]) == 2
    assert set(large_part_df.inputFiles()) < set(store.read("a").inputFiles())
    assert collect_sorted_rows(store.read("a")) == collect_sorted_rows(spark.range(102))


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        (df,) = run_concurrently(spark, lambda: scratch.materialise(spark.range(3)))
        scratch_file = get_first_input_file(df)
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_concurrent_actions_inherit_local_properties_without_sharing_them(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def set_and_read_property(value):
        inherited = sc.getLocalProperty("test.owner")
        sc.setLocalProperty("test.owner", value)
        barrier.wait(60)
        return inherited, sc.getLocalProperty("test.owner")

    sc.setLocalProperty("test.owner", "parent")
    results = run_concurrently(
        spark, lambda: set_and_read_property("a"), lambda: set_and_read_property("b")
    )
    assert results == [("parent", "a"), ("parent", "b")]


def test_writer_expires_only_its_own_superseded_parts(spark, tmp_path):
    with TableStore(spark, tmp_path).publish() as txn:
        other_writer_file = get_first_input_file(txn.replace("a", spark.range(1)))
    stale_writer = TableStore(spark, tmp_path)
    writer = TableStore(spark, tmp_path)
    own_files = []
    for _ in range(KEPT_VERSIONS + 2):
        with writer.publish() as txn:
            own_files.append(
                get_first_input_file(txn.replace("a", spark.range(1, numPartitions=1)))
            )
    assert [file.exists() for file in own_files] == [False] * 2 + [True] * KEPT_VERSIONS
    assert other_writer_file.exists()
    with pytest.raises(FileExistsError), stale_writer.publish():
        pass


def test_iteration_retains_only_latest_checkpoints(spark):
    checkpoints = scratch.IterationCheckpoints(keep=1)
    previous_file = get_first_input_file(checkpoints.save(spark.range(1))[0])
    latest_df, metrics = checkpoints.save(spark.range(4), total="sum(id)")
    assert (
        not previous_file.exists()
        and latest_df.count() == 4
        and metrics == {"total": 6}
    )


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))
