"""Run one job from the command line and write its result as Parquet.

    python -m tickledger core_positions /data/tables /data/out/core_positions
    python -m tickledger --list
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs, session, streaming_jobs


def available() -> dict:
    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder with one <table>.parquet per input table")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet, replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they do")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in found or not args.tables or not args.out:
        parser.error("give a job from --list, a tables folder and an output path")
    spark = session.build()
    found[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
