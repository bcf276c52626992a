"""Job discovery and the command line."""

from newslens.__main__ import main


def test_cli_run(spark, data_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    out = str(tmp_path / "prefs.parquet")
    assert main(["run", "category_preference", data_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", data_dir, out]) == 2
