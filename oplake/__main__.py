"""Run one job from the command line.

    python -m oplake oplake.plans.sales:sales_report /data/tables --out /data/reports/sales
    python -m oplake oplake.plans.flights:routes_job /data/tables --show 20

The job is named by module and function; it receives the session and the
folder of tables. With ``--out`` the result is written as Parquet, otherwise
its first rows are printed.
"""
from __future__ import annotations

import argparse
import importlib

from oplake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m oplake", description="Run one oplake job.")
    parser.add_argument("job", help="module:function, e.g. oplake.plans.sales:sales_report")
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    spark = build_session(f"oplake {function_name}", args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
