"""Where work folders live: under the session's reliable checkpoint folder."""

from __future__ import annotations

from batchprep import session


def test_work_dirs_sit_under_the_checkpoint_folder(spark):
    root = session.checkpoint_dir(spark)
    assert root and session.configured_checkpoint_dir(spark) == root
    a, b = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-") and b.startswith(root.rstrip("/") + "/job-")
