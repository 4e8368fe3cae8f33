"""Run one job from the command line.

    python -m factorlab models.fit_on_latest_ratings /data/ratings_dataset --show 20
    python -m factorlab ratings.rating_stats_per_movie /data/ratings_dataset --out /shared/stats

The job is named by its module under ``factorlab.plans`` and its function.
Its result is shown, or written as Parquet to ``--out`` (which must not
exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from factorlab.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m factorlab", description="Run one factorlab job.")
    parser.add_argument("job", help="module.function under factorlab.plans, e.g. models.fit_on_latest_ratings")
    parser.add_argument("dataset", help="folder holding the dataset's Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"factorlab.plans.{module_name}"), function_name)
    spark = build_session(master=args.master, app_name=f"factorlab {args.job}")
    result = job(spark, args.dataset)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
