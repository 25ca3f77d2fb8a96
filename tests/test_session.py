from terrace.session import run_folder, work_root


def test_work_root_uses_the_session_setting(spark):
    root = work_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")


def test_run_folders_are_fresh(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(work_root(spark)) and "/terrace/job/" in a
