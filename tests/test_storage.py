"""Tests for table folders and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stationflow.errors import MissingDataError, SetupError, WriteConflictError
from stationflow.sources import scratch
from stationflow.sources.filesystem import SharedPath
from stationflow.sources.table_folder import PartitionedRows, TableFolder
from stationflow.toolkit.parallel import run_concurrently
from tests.building import collect_sorted


def test_partition_overwrite_keeps_other_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    folder = TableFolder(spark, str(tmp_path))
    partition_expr = F.expr("id DIV 10")
    folder.commit(
        {
            "numbers": PartitionedRows(spark.range(5, 30, 10), partition_expr),
            "other": spark.range(1),
        },
        {"note": 1},
    )
    initial_paths = folder.paths("numbers")
    snapshot_reader = TableFolder(spark, str(tmp_path))
    folder.commit(
        {
            "numbers": PartitionedRows(
                spark.range(11, 13), partition_expr, replaces=["1", "2"]
            )
        }
    )

    reopened = TableFolder(spark, str(tmp_path))
    assert collect_sorted(reopened.read("numbers")) == [(5,), (11,), (12,)]
    assert collect_sorted(reopened.read("numbers", ["0", "7"])) == [(5,)]
    assert (reopened.names, reopened.notes) == (["numbers", "other"], {"note": 1})
    assert reopened.unused_paths() == initial_paths[1:]
    assert collect_sorted(snapshot_reader.read("numbers")) == [(5,), (15,), (25,)]


def test_commit_rejects_rows_for_partition_not_being_replaced(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    folder.commit({"numbers": PartitionedRows(spark.range(2), F.col("id"))})
    with pytest.raises(WriteConflictError, match="not to be replaced: 0"):
        folder.commit(
            {"numbers": PartitionedRows(spark.range(2), F.col("id"), replaces=["1"])}
        )


def test_failed_commit_publishes_no_tables(spark, tmp_path):
    failing_df = spark.range(1).select(
        F.raise_error("disk on fire").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="disk on fire"):
        TableFolder(spark, str(tmp_path)).commit(
            {"good": spark.range(1), "bad": failing_df}
        )
    with pytest.raises(MissingDataError):
        TableFolder(spark, str(tmp_path)).read("good")


def test_opens_latest_version_and_rejects_stale_writer(spark, tmp_path):
    stale_writer = TableFolder(spark, str(tmp_path))
    folder = TableFolder(spark, str(tmp_path))
    for count in range(1, 12):
        folder.commit({}, {"count": count})
        assert TableFolder(spark, str(tmp_path)).notes == {"count": count}
    with pytest.raises(WriteConflictError):
        stale_writer.commit({}, {"count": 0})


def test_checkpoint_dir_is_read_from_session_config(tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=None
    )
    assert Path(scratch.get_checkpoint_dir(session)) == tmp_path


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def write_scratch_file() -> SharedPath:
        return SharedPath(spark, scratch.materialize(spark.range(1)).inputFiles()[0])

    unscoped_path = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert [
        path.exists() for path in (unscoped_path, *scoped_paths, write_scratch_file())
    ] == [True, False, False, True]


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
