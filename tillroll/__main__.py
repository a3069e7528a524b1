"""Run a named job and write its result.

    spark-submit --py-files tillroll.zip tillroll/__main__.py JOB TABLES_DIR OUTPUT [--format parquet]
    python -m tillroll JOB TABLES_DIR OUTPUT

JOB is any job of ``tillroll.plans.jobs``, ``tillroll.plans.building_blocks``
or ``tillroll.streaming.jobs``; TABLES_DIR is the folder of input tables.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.plans import building_blocks, jobs
from tillroll.session import build_session
from tillroll.streaming import jobs as stream_jobs

MODULES = (jobs, building_blocks, stream_jobs)


def find_job(name: str):
    """The job function called ``name``."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="overwrite")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master) if args.master else build_session()
    job(spark, args.tables_dir).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
