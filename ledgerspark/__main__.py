"""Command-line runner: ``python -m ledgerspark JOB --tables DIR [--param NAME=VALUE ...]``.

Runs one job from ``ledgerspark.plans.jobs`` over a folder of finance tables
and either shows the result, or saves it with ``--out PATH`` as Parquet (or
JSON lines with ``--format json``). ``--list`` prints the jobs and their
parameters. Parameters are passed by name and converted to the type
that the job declares; lists are separated by commas. A shown result ends after
``--rows`` rows; a saved one is whole.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from ledgerspark.plans import jobs
from ledgerspark.session import build_session


def job_table() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def typed_parameters(job: Callable, given: dict[str, str]) -> dict:
    """The given texts as the types that the job declares for them."""
    declared = inspect.signature(job).parameters
    unknown = given.keys() - list(declared)[2:]
    if unknown:
        raise ValueError(f"{job.__name__} has no parameter {', '.join(sorted(unknown))}")

    def convert(text: str, kind: str):
        if "Iterable" in kind:
            return [int(part) if "int" in kind else part.strip() for part in text.split(",")]
        return int(text) if kind.startswith("int") else text

    return {name: convert(text, declared[name].annotation) for name, text in given.items()}


def main(argv: list[str] | None = None) -> int:
    table = job_table()
    parser = argparse.ArgumentParser(prog="python -m ledgerspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(table))
    parser.add_argument("--tables", help="folder holding the finance tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="save the result here instead of showing it")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without --out (default 50)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list jobs and their parameters")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            params = list(inspect.signature(fn).parameters.values())[2:]
            print(name, " ".join(f"{p.name}={p.default!r}" for p in params))
        return 0
    if not args.tables:
        parser.error("--tables is required")
    try:
        params = typed_parameters(table[args.job], dict(item.split("=", 1) for item in args.param))
    except ValueError as error:
        parser.error(str(error))
    existing = SparkSession.getActiveSession()
    spark = build_session(args.master)
    result = table[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
