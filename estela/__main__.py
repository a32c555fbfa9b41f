"""Run one job from the command line and write its result as Parquet.

    python -m estela reports.sales_by_product /data/star /data/out/ranking
    spark-submit estela/__main__.py streams.replicate_all_tables /data/star /data/out/summary

The job is named as ``<plans module>.<function>``; it is called with the
session and the table folder, and its result is written to the output
folder (which must not exist yet). A job that continues where an earlier run
stopped takes the folder it shares with that run as ``--keep``:

    python -m estela streams.resume_replication /data/star /data/out/monday --keep /data/replica
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from estela.session import build_session

PLAN_MODULES = (
    "alerts",
    "cdc",
    "customers",
    "datasets",
    "generate",
    "invoices",
    "maintenance",
    "metrics",
    "payroll",
    "replica",
    "reports",
    "security",
    "streams",
    "tickets",
)


def resolve_job(name: str):
    module_name, _, function = name.partition(".")
    if module_name not in PLAN_MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module in {', '.join(PLAN_MODULES)}")
    module = importlib.import_module(f"estela.plans.{module_name}")
    job = getattr(module, function, None)
    if not callable(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


# What jobs call the folder that holds their tables and progress between runs.
KEPT_FOLDERS = ("layout_root", "root")


def kept_folder(job, folder: str | None) -> dict[str, str]:
    """The argument that makes a job work in ``folder``."""
    if folder is None:
        return {}
    names = [name for name in KEPT_FOLDERS if name in inspect.signature(job).parameters]
    if not names:
        raise SystemExit("this job keeps nothing between runs")
    return {names[0]: folder}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="estela", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>.<function>, e.g. reports.sales_by_product")
    parser.add_argument("tables", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--as-of", help="reporting clock, 'YYYY-MM-DD HH:MM:SS' UTC")
    parser.add_argument("--keep", help="folder in which the job keeps its tables and progress between runs")
    args = parser.parse_args(argv)
    job = resolve_job(args.job)
    kept = kept_folder(job, args.keep)
    spark = build_session()
    if args.as_of:
        spark.conf.set("estela.as_of", args.as_of)
    job(spark, args.tables, **kept).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
