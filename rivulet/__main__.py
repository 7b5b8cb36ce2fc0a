"""Command line: run one job over a folder of tables and write its result.

    python -m rivulet <job> <tables_folder> <output_folder> [--format parquet|json|csv]
    python -m rivulet --list

Jobs named ``live.*`` run as streams and go on where their last run ended.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from rivulet.plans import archive, customers, listen, live, orders, profiles, requests, sketches, sql, subscription_jobs, typed

_MODULES = (listen, profiles, sketches, requests, sql, subscription_jobs, archive, orders, customers, typed)


def jobs(modules=_MODULES) -> dict:
    """Every public job function taking ``(spark, base)``, by name."""
    found = {}
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "base"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def all_jobs() -> dict:
    """The jobs on stored tables and, as ``live.<name>``, those that run as streams."""
    return jobs() | {f"live.{name}": job for name, job in jobs((live,)).items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = all_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:32s} {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.tables and args.output):
        parser.error("job, tables folder and output folder are required")
    from rivulet.session import build_session

    spark = build_session(f"rivulet-{args.job}")
    registry[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
