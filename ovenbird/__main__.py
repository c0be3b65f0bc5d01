"""Run one job from the command line.

    python -m ovenbird JOB LOCATION [--output PATH] [--show N] [--master URL]

``LOCATION`` is the folder of raw tables.  With ``--output`` the result is
written there as Parquet (replacing what was there); otherwise the first
``--show`` rows are printed.  ``python -m ovenbird --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from ovenbird import jobs
from ovenbird.session import build_session


def available_jobs() -> dict[str, object]:
    """Every public ``(spark, location)`` function of ``ovenbird.jobs``."""
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_")
            and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ovenbird", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("location", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.location:
        parser.error(f"unknown job {args.job!r} or missing location; see --list")
    spark = build_session(args.master) if args.master else build_session()
    result = registry[args.job](spark, args.location)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
