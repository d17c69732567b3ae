"""Run one job from the command line.

    python -m tillhouse JOB STORE_FOLDER [--out FOLDER] [--show N] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. A job that returns a table of checks ends with an error if one of them fails. On a cluster, submit with ``spark-submit -m tillhouse`` and the cluster's
session settings (``spark.checkpoint.dir`` names the shared folder for load outputs).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillhouse.jobs import JOBS, JOBS_WITH_FOLDERS
from tillhouse.plans.quality import raise_on_failure
from tillhouse.session import ensure_checkpoint_dir, local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS | JOBS_WITH_FOLDERS))
    parser.add_argument("store", help="folder holding <table>.parquet for each store table")
    parser.add_argument("--files", help="folder of payment CSV files, for jobs that load them")
    parser.add_argument("--warehouse", help="lasting warehouse folder, for jobs that load into one")
    parser.add_argument("--relabels", help="CSV of region_id, region_name, region_code, for region_reload")
    parser.add_argument("--requests", help="CSV of client_id, for customer_erasure")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="run locally, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)
    job, options = JOBS_WITH_FOLDERS.get(args.job) or (JOBS[args.job], [])
    missing = [f"--{name}" for name in options if getattr(args, name) is None]
    if missing:
        parser.error(f"{args.job} needs {' and '.join(missing)}")
    if args.master:
        cores = args.master.removeprefix("local[").removesuffix("]")
        spark = local_session(cores=cores)
    else:
        spark = SparkSession.builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    result = job(spark, args.store, *[getattr(args, name) for name in options])
    if args.out:
        result.write.parquet(args.out)
        result = spark.read.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if "passed" in result.columns:
        raise_on_failure(result)


if __name__ == "__main__":
    main()
