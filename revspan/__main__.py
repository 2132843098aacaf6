"""Run one job: ``python -m revspan JOB TABLES_DIR [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from revspan import jobs
from revspan.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__
                  and f.__annotations__["return"] == "DataFrame")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revspan", description="Run a revspan job on a folder of raw extracts.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder of <table>.parquet, or of <table>.csv for csv_retention_report")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
