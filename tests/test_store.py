"""Where jobs write: the session's shared checkpoint folder, a fresh folder per run."""

from ledgerloom.sources.store import job_dir, materialize, shared_dir


def test_job_folders_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = job_dir(spark, "report"), job_dir(spark, "report")
    assert first.startswith(base + "/ledgerloom/report/") and second.startswith(base + "/ledgerloom/report/")
    assert first != second
    assert job_dir(spark, "report", run_id="daily") == f"{base}/ledgerloom/report/daily"


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    kept = materialize(df)
    assert sorted(r.x for r in kept.collect()) == list(range(0, 20, 2))
    assert "Range" not in kept._jdf.queryExecution().optimizedPlan().toString()
