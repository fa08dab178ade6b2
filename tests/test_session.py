"""Session helpers: sizing advice and the checkpoint folder."""

from __future__ import annotations

from pitwall.session import checkpoint_root, sizing_for, work_dir


def test_sizing_scales_with_input():
    small, large = sizing_for(10 * 1024 ** 2), sizing_for(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert large["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert int(sizing_for(512 * 1024 ** 3)["spark.sql.shuffle.partitions"]) == 2048


def test_work_dirs_are_new_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
