"""Run one job from the command line.

    python -m palletwise <job> <root> [--out FOLDER] [--show N] [--master URL]

`root` is the folder holding the raw tables. With `--out` the result is
written there as Parquet; otherwise the first rows are printed. A load whose
checks find violations publishes nothing and ends with exit code 1.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from palletwise import jobs
from palletwise.session import build_session

# Loads that return a report of their checks.
CHECKED_LOADS = ("publish_star",)


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m palletwise", description="Run one warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job in CHECKED_LOADS and result.filter("violations > 0").count():
        sys.exit(1)


if __name__ == "__main__":
    main()
