"""Test that file and table writes are atomic and a run deletes only its own scratch data."""

from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from skytally.storage import files, scratch
from skytally.storage.snapshots import SnapshotTable, upsert_rows
from tests.compare import assert_same_rows, count_rewritten_rows


def upsert(table, rows):
    updates_df = table.spark.createDataFrame(rows, "bucket int, key string, value int")
    table.merge(
        updates_df,
        F.col("bucket"),
        lambda old, new: upsert_rows(old, new, ["bucket", "key"]),
    )


def test_failed_write_preserves_existing_file(tmp_path):
    def fail_mid_write(sink):
        sink.write(b"half")
        raise RuntimeError("made-up failure")

    files.write_bytes_atomic(f"file:{tmp_path}/a.gz", b"whole")
    with pytest.raises(RuntimeError):
        files.publish(f"file://{tmp_path}/a.gz", fail_mid_write)
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("a.gz", b"whole")
    ]


def test_replaces_file_when_filesystem_rename_cannot_overwrite(tmp_path, monkeypatch):
    class NoOverwriteFileSystem(fs.LocalFileSystem):
        def move(self, source, target):
            if self.get_file_info(target).is_file:
                raise OSError("the target exists")
            super().move(source, target)

    monkeypatch.setitem(
        files._remote_roots,
        "hdfs://name:8020/",
        (NoOverwriteFileSystem(), str(tmp_path)),
    )
    for content in (b"first", b"second"):
        files.write_bytes_atomic("hdfs://name:8020/data/a.zip", content)
    assert files.names("hdfs://name:8020/data") == ["a.zip"]
    assert (tmp_path / "data/a.zip").read_bytes() == b"second"


def test_failed_merge_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), part_bytes=100)
    upsert(table, [(0, None, 1), (1, "a", 1)])
    with pytest.raises(Exception, match="made-up"):
        failure = F.raise_error("made-up failure").cast("int")
        table.merge(
            table.read(),
            F.col("bucket"),
            lambda old, _: old.withColumn("value", failure),
        )
    assert_same_rows(table.read(), [(0, None, 1), (1, "a", 1)])
    upsert(table, [(0, None, 2)])
    assert_same_rows(table.read(), [(0, None, 2), (1, "a", 1)])
    assert count_rewritten_rows(table) == 1


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    upsert(SnapshotTable(spark, str(tmp_path), part_bytes=100), [(0, "a", 1)])
    table = SnapshotTable(spark, str(tmp_path), keep_versions=2)
    upsert(table, [(1, "b", 2)])
    for value in (3, 4, 5):
        upsert(table, [(0, "a", value)])
    assert [int(name[:8]) for name in files.names(str(tmp_path))] == [1, 2, 4, 5]
    assert_same_rows(table.read(4), [(0, "a", 4), (1, "b", 2)])
    assert table.unused_folders() == [str(path) for path in tmp_path.glob("00000001-*")]


def test_staged_data_is_written_under_scratch_root_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        path = staged_df.inputFiles()[0]
        assert files.resolve_path(path)[1].startswith(
            files.resolve_path(scratch.get_scratch_root(spark))[1]
        )
    assert not files.exists(path)


def test_scratch_scope_deletes_only_its_own_folders(spark, tmp_path):
    outer = scratch.create_scratch_folder(spark, "outer")
    with scratch.scratch_scope():
        inner = scratch.create_scratch_folder(spark, "inner")
    assert files.exists(outer) and not files.exists(inner)
    for folder in (outer, str(tmp_path)):
        scratch.release(folder)
    assert tmp_path.exists() and not files.exists(outer)


def test_scratch_root_has_no_local_fallback_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_path_without_scheme_resolves_against_default_filesystem(
    spark, tmp_path, monkeypatch
):
    fake_remote_root = fs.LocalFileSystem(), str(tmp_path)
    monkeypatch.setitem(files._remote_roots, "hdfs://name:8020/", fake_remote_root)
    spark.conf.set("fs.defaultFS", "hdfs://name:8020")
    try:
        assert files.qualified("/tmp/marker") == "hdfs://name:8020/tmp/marker"
        files.write_bytes_atomic("/tmp/marker", b"shared")
        with pytest.raises(ValueError, match="absolute path"):
            files.exists("marker")
    finally:
        spark.conf.unset("fs.defaultFS")
    assert (tmp_path / "tmp/marker").read_bytes() == b"shared"
