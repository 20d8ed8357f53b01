"""Run a streaming job from the command line.

    python -m scoreline.streaming current LANDING SINK CHECKPOINT [--files-per-batch N] [--continuous]
    python -m scoreline.streaming hourly  LANDING SINK CHECKPOINT [...]
    python -m scoreline.streaming ingest  LANDING ROOT CHECKPOINT [...]

``current`` and ``hourly`` read Parquet prediction files landing in LANDING;
``ingest`` reads score files landing under
``LANDING/submission_id=<id>/file_name=<name>/``.  Without ``--continuous``
the job processes everything that has landed and stops; run it again later
to pick up from its checkpoint.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from scoreline.streaming.ingest import start_ingest
from scoreline.streaming.scores import start_current_scores, start_hourly_counts

JOBS = {"current": start_current_scores, "hourly": start_hourly_counts, "ingest": start_ingest}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scoreline.streaming",
                                     description=__doc__.strip().splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("landing")
    parser.add_argument("output")
    parser.add_argument("checkpoint")
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--continuous", action="store_true",
                        help="keep running and process files as they land")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"scoreline-stream-{args.job}").getOrCreate()
    query = JOBS[args.job](spark, args.landing, args.output, args.checkpoint,
                           args.files_per_batch, available_now=not args.continuous)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
