"""Tests for running jobs from the command line and for the README's job list and examples."""

import re
from pathlib import Path

import pytest

from barloom.__main__ import main
from barloom.jobs import discover_jobs
from barloom.plans import daily_features_sql
from tests.compare import assert_matches_sql

README = Path(__file__).parents[1] / "README.md"


def test_cli_saves_result(spark, awkward_dir, tmp_path):
    main(
        [
            "log_returns",
            awkward_dir,
            "--out-dir",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/saved"),
        daily_features_sql.GUARDED_LOG_RETURNS,
        awkward_dir,
    )
    assert (tmp_path / "out" / "rejected").is_dir()


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in discover_jobs())


def test_cli_rejects_out_dir_for_job_that_does_not_write(capsys):
    with pytest.raises(SystemExit):
        main(["lags", "tables", "--out-dir", "out"])
    assert "use --save" in capsys.readouterr().err


def test_readme_lists_every_job():
    assert [
        name for name in discover_jobs() if f"`{name}`" not in README.read_text()
    ] == []


def test_readme_examples_return_rows(spark, awkward_dir):
    market_sections, _, _ = README.read_text().partition("## Text corpora")
    examples = re.findall(r"```python\n(.*?)```", market_sections, re.DOTALL)
    assert examples
    for example in examples:
        namespace = {"spark": spark, "data_dir": awkward_dir}
        exec(example, namespace)
        assert namespace["result"].collect()
