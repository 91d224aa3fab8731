"""Scratch folders: fresh ones are new; only folders under the scratch space are removed."""

import os

import pytest

from trialgraph.session import fresh_dir, path_exists, remove_own_dir, scratch_dir


def test_fresh_folder_is_written_and_removed(spark):
    path = fresh_dir(spark, "session-test")
    assert not path_exists(spark, path)
    spark.range(3).write.parquet(path)
    assert path_exists(spark, path)
    remove_own_dir(spark, path)
    assert not path_exists(spark, path)


def test_folders_outside_scratch_are_refused(spark, tmp_path):
    outside = tmp_path / "keep"
    outside.mkdir()
    with pytest.raises(ValueError):
        remove_own_dir(spark, str(outside))
    with pytest.raises(ValueError):
        remove_own_dir(spark, scratch_dir(spark))
    assert os.path.isdir(outside)
