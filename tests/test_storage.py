"""Shared working storage."""

from marketlane.storage import new_work_dir, shared_root


def test_work_dirs_live_under_the_configured_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root == configured.rstrip("/")
    a, b = new_work_dir(spark, "collections/x"), new_work_dir(spark, "collections/x")
    assert a != b and a.startswith(f"{root}/collections/x/")
