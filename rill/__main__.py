"""Run one job from the command line and land its result.

    python -m rill clicks.tumbling_pv_per_user /data/tables --out /data/out/pv
    spark-submit --master yarn rill/__main__.py cdc.cdc_current_state s3://bucket/tables --out s3://bucket/state

The job is named by its module and function under ``rill.plans``. Parameters
are passed as ``--param name=value`` (integers are converted). The result is
written as Parquet (or another format with ``--format``); an existing output
is never replaced: the write fails unless ``--mode append`` is given. Without
``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    if not module_name or not function or function.startswith("_"):
        raise SystemExit(f"name a job as <module>.<function> under rill.plans, not {name!r}")
    try:
        module = importlib.import_module(f"rill.plans.{module_name}")
    except ModuleNotFoundError:
        raise SystemExit(f"no job module rill.plans.{module_name}") from None
    job = getattr(module, function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in rill.plans.{module_name}")
    return job


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"parameters are name=value, not {pair!r}")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rill", description="Run one rill job.")
    parser.add_argument("job", help="<module>.<function> under rill.plans, e.g. clicks.tumbling_pv_per_user")
    parser.add_argument("data_dir", help="folder (any Spark file system URI) holding the input tables")
    parser.add_argument("--out", help="where to write the result; printed when omitted")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append"],
                        help="fail if the output exists (default) or append to it")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is omitted")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"rill {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **parse_params(args.param))
    if args.out:
        result.write.format(args.format).mode(args.mode).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
