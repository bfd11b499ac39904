"""Run one job from the command line.

    python -m tillcraft JOB DATA_DIR [--master local[8]] [--show 20] [--out PATH]

JOB is a function name in ``tillcraft.jobs`` (``python -m tillcraft --list``
prints them); DATA_DIR holds the input tables.  The result is shown, or
written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tillcraft import jobs
from tillcraft.config import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
            and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillcraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from --list and the folder of input tables")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
