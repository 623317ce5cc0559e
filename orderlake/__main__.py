"""Run one job from the command line.

    python -m orderlake <job> <folder of raw Parquet tables> [--out PATH] [--show N] [--master URL]

Without --out the first N rows are printed; with --out the result is
written as Parquet (overwriting).  `python -m orderlake --list` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from orderlake import entrypoints
from orderlake.session import build_session


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
            if fn.__module__ == entrypoints.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
            and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(args.master)
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
