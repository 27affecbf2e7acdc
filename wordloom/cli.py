"""Run one job from the command line, for ``spark-submit`` or ``python -m wordloom.cli``.

    spark-submit --py-files wordloom.zip wordloom/cli.py case_forms \\
        --root s3a://bucket/dictionary --result s3a://bucket/results/case_forms

The job reads the tables under ``--root``; its result is written as Parquet
to ``--result`` (or its row count printed when no result folder is given).
Jobs that write stages of their own take ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from wordloom.plans import (
    capture, dump, inventory, lookup, profiles, quality, relations, sampling, senses, serialization, structure, updates,
    word_forms,
)

MODULES = (word_forms, inventory, senses, sampling, profiles, capture, quality, lookup, relations, dump, structure, updates, serialization)


def jobs() -> dict:
    """Every job of the plan modules: public functions taking ``(spark, root, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run a wordloom job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--result", help="write the job's result here as Parquet")
    parser.add_argument("--out", help="folder for the stages or exports the job writes")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wordloom-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.root, **kwargs)
    if args.result:
        result.write.mode("errorifexists").parquet(args.result)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
