"""Run one job from the command line.

    python -m tablemend employee.update_salary_only /lake/hr /lake/out/salary_patch
    python -m tablemend feed.hot_update_keys /lake/hr --show 10

The job is ``<module>.<function>`` from ``tablemend.plans`` (or ``tablemend.streaming``);
every job takes the Spark session and the folder holding the tables. The result
is written to ``output`` in overwrite mode when given, and/or shown.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablemend.sources.sinks import overwrite_table

PACKAGES = ("tablemend.plans", "tablemend.streaming")


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function named ``<module>.<function>``; raises ``LookupError`` if there is none."""
    module_name, _, function_name = name.rpartition(".")
    if not module_name or function_name.startswith("_"):
        raise LookupError(f"name a job as <module>.<function>, got {name!r}")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        job = getattr(module, function_name, None)
        if callable(job):
            return job
    raise LookupError(f"no job {name!r} in {', '.join(PACKAGES)}")


def main(argv: Sequence[str] | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="python -m tablemend", description="Run one tablemend job.")
    parser.add_argument("job", help="<module>.<function>, for example employee.update_salary_only")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (overwritten)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tablemend {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        overwrite_table(result, args.output, args.format)
    if args.show:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
