"""The command line runs a query and writes its result."""

from scoreline import cli
from tests.frames import data_folder


def test_cli_lists_and_runs(spark, scratch, capsys):
    assert cli.main(["--list"]) == 0
    assert "latest_scores" in capsys.readouterr().out
    out = f"{scratch}/summary"
    assert cli.main(["score_summary", data_folder("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_streaming_command_runs_until_caught_up(spark, scratch):
    import datetime as dt

    from scoreline.streaming.__main__ import main
    from scoreline.streaming.scores import current_scores_table

    t0 = dt.datetime(2026, 3, 1)
    rows = [(1, 10, 0.2, t0, t0), (1, 10, 0.3, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=1))]
    spark.createDataFrame(rows, "run_id long, case_id long, score double, scored_at timestamp_ntz, "
                                "ingested_at timestamp_ntz").write.parquet(f"{scratch}/in")
    assert main(["current", f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"]) == 0
    (row,) = current_scores_table(spark, f"{scratch}/out").collect()
    assert (row.score, row.n_rows) == (0.3, 2)
