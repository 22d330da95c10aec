"""The shared working folder comes from spark.checkpoint.dir."""

from __future__ import annotations

from paystream.session import checkpoint_root, path_exists, work_folder


def test_working_folders_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = work_folder(spark, "job"), work_folder(spark, "job")
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")
    assert first != second
    assert spark.sparkContext.getCheckpointDir() is not None


def test_path_exists_uses_the_paths_file_system(spark, tmp_path):
    assert not path_exists(spark, str(tmp_path / "absent"))
    (tmp_path / "present").mkdir()
    assert path_exists(spark, str(tmp_path / "present"))
    assert path_exists(spark, "file://" + str(tmp_path / "present"))
