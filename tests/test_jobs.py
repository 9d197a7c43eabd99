import inspect

from servicerlake.jobs import _RUNNERS, registry


def test_every_runner_resolves_and_takes_spark_and_folder():
    jobs = registry()
    assert set(_RUNNERS) <= set(jobs)
    for name, fn in jobs.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_every_job_runs_on_empty_tables(spark, tables_dir, tmp_path):
    from servicerlake.sources.tables import LANDING_TABLES, read_table, table_path
    for name in LANDING_TABLES:
        read_table(spark, tables_dir, name).limit(0).coalesce(1).write.parquet(table_path(str(tmp_path), name))
    for name, job in registry().items():
        assert job(spark, str(tmp_path)).count() >= 0, name


def test_checkpoint_folder_comes_from_the_session(spark):
    import os

    from servicerlake.session import checkpoint_root
    from servicerlake.streaming.common import run_folder
    root = spark.conf.get("spark.checkpoint.dir")
    assert root and checkpoint_root(spark) == root
    assert os.path.dirname(run_folder(spark, "job")) == root.rstrip("/")


def test_command_line_lists_and_runs(spark, tables_dir, tmp_path, capsys):
    from servicerlake.__main__ import main
    assert main(["list"]) == 0
    assert "monthly_delinquency" in capsys.readouterr().out.split()
    out = str(tmp_path / "shares")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert main(["run", "channel_percent", tables_dir, "--out", out, "--master", "local[2]",
                     "--shuffle-partitions", "4"]) == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    from servicerlake.plans import pipeline
    assert spark.read.parquet(out).count() == pipeline.channel_percent(spark, tables_dir).count()
    assert main(["run", "no_such_job", tables_dir]) == 2
