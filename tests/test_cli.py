"""The command-line runner."""

from __future__ import annotations

from pricewise.__main__ import main
from pricewise.jobs.registry import jobs
from pricewise.session import run_folder


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "star_schema_sql_build" in names and "inflation_index" in names
    assert names == sorted(jobs())


def test_writes_result_to_new_folder(spark, small_dir):
    out = f"{run_folder(spark, 'cli')}/ranking"
    assert main(["supermarket_ranking", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
