"""Run one job from the command line.

    python -m cropspark build_annual_summary /data/crops [--store DIR] [--master local[*]] [--show N]

The job name is any job function of ``cropspark.plans`` or ``cropspark.streaming.jobs``; it is
run on the input folder and its result is counted (and optionally shown).
"""

import argparse
import importlib

MODULES = ("cropspark.plans.annual", "cropspark.plans.daily", "cropspark.plans.inputs",
           "cropspark.plans.models", "cropspark.plans.quality", "cropspark.plans.incremental",
           "cropspark.streaming.jobs")


def find_job(name):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == mod:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m cropspark")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--store", help="folder for stored tables (spark.cropspark.store)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: the session's")
    parser.add_argument("--show", type=int, default=0, help="rows to print")
    args = parser.parse_args(argv)

    from .session import STORE_CONF, build_session
    extra = {STORE_CONF: args.store} if args.store else {}
    spark = build_session(master=args.master or "local[*]", extra=extra)
    df = find_job(args.job)(spark, args.root)
    if df is None:
        print(f"{args.job}: stopped before completion")
        return
    print(f"{args.job}: {df.count()} rows")
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
