"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from rowsmith.workspace import new_run_dir, shared_root


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
