"""Run one job from the command line.

    python -m officeflow department_report /data/office --output /data/reports/department_report
    spark-submit --py-files officeflow.zip officeflow/__main__.py department_report /data/office

Without ``--output`` the first rows are shown.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from officeflow.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="officeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"give a job name ({', '.join(sorted(JOBS))}) and an input folder")
    spark = SparkSession.builder.appName(f"officeflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
