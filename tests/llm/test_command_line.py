from __future__ import annotations

from eventweir.llm import __main__ as command_line
from eventweir.llm import queries
from tests.support import assert_same_rows, collect_rows


def test_runs_job_by_name_and_saves_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["url_verdicts", f"--data={sample_dir}", f"--save={tmp_path}/verdicts"]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert_same_rows(
        collect_rows(saved_df), collect_rows(queries.url_verdicts(spark, sample_dir))
    )
