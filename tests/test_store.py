"""Tests for atomic commits in the table store."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.building import crashing_on, values
from tidebook.sources.scratch import new_scratch_path
from tidebook.sources.store import Store


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.root)


def test_crash_before_commit_leaves_tables_and_metadata_unchanged(spark, store):
    with store.publishing() as txn:
        txn.replace("numbers", spark.range(2))
    with crashing_on("others"), store.publishing() as txn:
        txn.replace("numbers", spark.range(5))
        txn.note("progress", 1)
        txn.append("others", spark.range(1))
    for reader in (store, reopen_store(store)):
        assert (
            reader.tables(),
            reader.note("progress"),
            values(reader.read("numbers")),
        ) == (["numbers"], None, [0, 1])


def test_table_can_be_overwritten_from_itself_without_deleting_files(spark, store):
    with store.publishing() as txn:
        txn.replace("numbers", spark.range(2))
    original_df = store.read("numbers")
    original_files = set(Path(store.root).rglob("*"))
    with store.publishing() as txn:
        txn.replace("numbers", original_df.selectExpr("id + 10 AS id"))
    assert (values(original_df), values(store.read("numbers"))) == ([0, 1], [10, 11])
    assert original_files <= set(Path(store.root).rglob("*"))


def test_partition_overwrite_preserves_other_partitions(spark, store):
    partition_expr = F.expr("id div 10")
    with store.publishing() as txn:
        txn.replace("numbers", spark.range(8, 22), partition_expr)
    untouched_folders = store.folders("numbers", ["0", "2"])
    with store.publishing() as txn:
        assert txn.replace_partitions(
            "numbers", spark.range(15, 16), partition_expr
        ) == ["1"]
    assert values(reopen_store(store).read("numbers")) == [8, 9, 15, 20, 21]
    assert store.folders("numbers", ["0", "2"]) == untouched_folders
    assert values(store.read("numbers", ["7"])) == []


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    with store.publishing() as txn:
        txn.append("numbers", spark.range(1))
        txn.append("numbers", spark.range(1, 2).withColumn("label", F.lit("b")))
    assert values(store.read("numbers")) == [(0, None), (1, "b")]
    with pytest.raises(TypeError), store.publishing() as txn:
        txn.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_concurrent_writer_fails_instead_of_overwriting(spark, store):
    second_writer = reopen_store(store)
    with store.publishing() as txn:
        txn.note("owner", "first")
    with pytest.raises(FileExistsError), second_writer.publishing() as txn:
        txn.note("owner", "second")
    assert reopen_store(store).note("owner") == "first"


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "trial")
    cluster_session.conf.get.return_value = "hdfs:/shared"
    new_scratch_path(cluster_session, "trial")
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:/shared"
    )


def test_compaction_preserves_rows_and_skips_external_data(spark, store, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "history"))
    with store.publishing() as txn:
        txn.adopt("ids", str(tmp_path / "history"), spark.range(1).schema)
        for row_id in (1, 2, 3):
            txn.append("ids", spark.range(row_id, row_id + 1))
    store.compact(max_folders=3)
    assert len(store.folders("ids")) == 2
    assert (values(store.read("ids")), values(store.read("ids", adopted=False))) == (
        [0, 1, 2, 3],
        [1, 2, 3],
    )


def test_compaction_skips_large_folders(spark, store):
    for row_count in (50_000, 1, 1, 1):
        with store.publishing() as txn:
            txn.append("ids", spark.range(row_count, numPartitions=1))
    large_folder = store.folders("ids")[0]
    store.compact(max_folders=3, small_bytes=50_000)
    assert (
        len(store.folders("ids")) == 2
        and large_folder in store.folders("ids")
        and store.read("ids").count() == 50_003
    )
