"""Run one job from the command line.

    python -m farebox JOB BASE_DIR [--out PATH] [--show N]
    spark-submit farebox/__main__.py JOB BASE_DIR --out s3://bucket/results/JOB

``JOB`` is the name of a ``run_*`` function in ``farebox.plans`` without the
prefix (for example ``build_all_models`` or ``monthly_zone_revenue``);
``python -m farebox --list`` prints them.  With ``--out`` the result is
written as Parquet to a folder that must not exist yet; otherwise its first
rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys
from collections.abc import Callable


def jobs() -> dict[str, Callable]:
    """Every ``run_*`` job function of the ``farebox.plans`` modules, by name."""
    import farebox.plans as plans

    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"farebox.plans.{info.name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = fn
            elif attr == "build_all_models":
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description="Run one farebox job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        try:
            for name in sorted(available):
                doc = (available[name].__doc__ or "").strip().splitlines()
                print(f"{name:34s} {doc[0] if doc else ''}")
        except BrokenPipeError:
            pass
        return 0
    if not args.job or not args.base_dir:
        parser.error("give a job and a base folder (or --list)")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"farebox-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
