"""Command line: run one job on a source folder and write or show its result.

    spark-submit --py-files passoire.zip run_job.py renovation_priority_report /data/dpe --output /data/out/report
    python -m passoire kpis /data/dpe --show
"""

from __future__ import annotations

import argparse
import inspect

from passoire.plans import budget, dashboard, events, exploration, geography, load, streams
from passoire.session import build_session

MODULES = (exploration, dashboard, budget, load, events, streams, geography)


def available_jobs() -> dict:
    """Every job of the plans, by name: the functions taking (spark, source_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="passoire", description="Run one renovation-priority job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding dpe_extrait.parquet and the other tables")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)
    spark = build_session()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
