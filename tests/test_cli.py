"""Tests for the command-line interface."""

import pytest

from cabinreel.cli import main
from cabinreel.jobs import find_jobs
from cabinreel.sources.warehouse import Warehouse


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(find_jobs())


def test_run_writes_result_and_job_tables(spark, small_dir, tmp_path, capsys):
    main(["run", "silver_build", small_dir, str(tmp_path)])
    assert "removed_rows" in capsys.readouterr().out
    warehouse = Warehouse(spark, str(tmp_path / "silver_build"))
    assert (
        warehouse.read("result").first().kept_rows
        == warehouse.read("silver/ratings").count()
    )


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "in", "out"])
    assert "invalid choice" in capsys.readouterr().err
