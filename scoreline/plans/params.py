"""Default parameters of the named queries, resolved from the small runs table.

Single-run queries default to the most recently started run (ties to the
larger id); comparisons default to that run against the one started before
it.  Resolving a run to a literal lets the Parquet scan of predictions push
``run_id = R`` down to row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL forms of the same choices, for the check queries.
LATEST_RUN_SQL = "(SELECT run_id FROM runs ORDER BY started_at DESC, run_id DESC LIMIT 1)"
PREVIOUS_RUN_SQL = ("(SELECT run_id FROM runs ORDER BY started_at DESC, run_id DESC "
                    "LIMIT 1 OFFSET 1)")


def runs_by_recency(runs: DataFrame, n: int) -> list[int]:
    rows = runs.select("run_id", "started_at").orderBy(
        F.col("started_at").desc(), F.col("run_id").desc()).limit(n).collect()
    return [int(r.run_id) for r in rows]


def latest_run(runs: DataFrame) -> int:
    """The most recently started run."""
    found = runs_by_recency(runs, 1)
    if not found:
        raise ValueError("the runs table is empty")
    return found[0]


def latest_two_runs(runs: DataFrame) -> tuple[int, int]:
    """(previous run, latest run) by start time."""
    found = runs_by_recency(runs, 2)
    if len(found) < 2:
        raise ValueError("comparing runs needs at least two runs")
    return found[1], found[0]
