"""Run a job from the command line and store its result.

    python -m dxtally.cli category_report /data/hospital --output /reports/urgencias
    spark-submit --py-files dxtally.zip dxtally/cli.py all_services_report /data/hospital --output /reports/all

Without ``--output`` the first rows are printed. One-service jobs take
``--service`` (default: the emergency service).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dxtally.plans import audit_jobs, catalogue_jobs, delivery_jobs, encounter_jobs, hospital_jobs, service_jobs, workbook_jobs
from dxtally.session import build_session

JOB_MODULES = (service_jobs, hospital_jobs, catalogue_jobs, audit_jobs, encounter_jobs, workbook_jobs, delivery_jobs)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job function ``(spark, data_dir, ...)`` of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            takes_tables = list(signature.parameters)[:2] == ["spark", "data_dir"]
            gives_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and gives_frame:
                jobs[name] = fn
    return jobs


def run(spark: SparkSession, job: str, data_dir: str, service: str | None = None) -> DataFrame:
    """The result of ``job`` over the tables in ``data_dir``."""
    jobs = available_jobs()
    if job not in jobs:
        raise ValueError(f"unknown job {job!r}; choose from {', '.join(sorted(jobs))}")
    fn = jobs[job]
    if service is not None:
        if "service" not in inspect.signature(fn).parameters:
            raise ValueError(f"job {job!r} covers every service and takes no --service")
        return fn(spark, data_dir, service=service)
    return fn(spark, data_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a dxtally job and store its result.")
    parser.add_argument("job", help="job name, such as category_report or all_services_report")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--service", help="service for one-service jobs")
    parser.add_argument("--output", help="where to write the result (replaced if present)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="output format")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"dxtally-{args.job}")
    result = run(spark, args.job, args.data_dir, args.service)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.save(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
