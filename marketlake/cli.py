"""Run one job from the command line.

    python -m marketlake reports.product_quality /data/exports --show 20
    python -m marketlake warehouse.build_warehouse /data/exports --output /shared/summary

The job is named by its module and function under ``marketlake.plans`` (or
``marketlake.streaming``); it is called as ``job(spark, source_dir)``. The
result is shown, or written as Parquet to a new ``--output`` folder (an
existing folder is an error, nothing is overwritten). Under ``spark-submit``
the submitted session is used; ``--master`` starts a session of its own.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import apply_runtime_settings, build_session

PACKAGES = ("marketlake.plans", "marketlake.streaming")


def resolve(job: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function for a dotted name such as ``reports.product_quality``."""
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise ValueError(f"name a job as module.function, not {job!r}")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        function = getattr(module, function_name, None)
        if callable(function) and not function_name.startswith("_"):
            return function
    raise ValueError(f"no job {job!r} in {', '.join(PACKAGES)}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under marketlake.plans, e.g. reports.product_quality")
    parser.add_argument("source_dir", help="folder with one Parquet file per raw export")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--master", help="start a session on this master instead of the current one")
    args = parser.parse_args(argv)
    if spark is None:
        spark = build_session(args.master) if args.master else apply_runtime_settings(
            SparkSession.builder.getOrCreate())
    result = resolve(args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return result
