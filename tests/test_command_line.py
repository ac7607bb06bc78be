from __future__ import annotations

import pytest

from rallylog.cli import main
from rallylog.jobs import JOBS
from tests.support import FAULT, collect_column, make_point, write_export


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    export_path = tmp_path / "match.csv"
    result_path = str(tmp_path / "result")
    write_export(
        export_path,
        [
            (1, message_id, make_point(f"Team{side}"))
            for message_id, side in enumerate("ABB")
        ],
    )
    main(["rolling_momentum", str(export_path), "--span", "2", "--save", result_path])
    assert collect_column(
        spark.read.parquet(result_path), "recent_share_a", "point_no"
    ) == [1.0, 0.5, 0.0]


def test_batch_run_writes_tables_and_prints_result(spark, tmp_path, capsys):
    write_export(
        tmp_path / "in" / "1.csv", [(1, 1, FAULT), (1, 2, make_point("TeamA"))]
    )
    main(["run_all", str(tmp_path / "in"), "--output", str(tmp_path / "out")])
    assert "PointScored" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out/serves").count() == 2
