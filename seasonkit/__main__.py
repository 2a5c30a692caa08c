"""Command line: ``python -m seasonkit <job> --tables ROOT --output OUT``.

Runs one job of ``seasonkit.jobs`` over the tables under ROOT.  Jobs with a
publisher write their datasets the way ``seasonkit.publish`` describes; any
other job's result is written to OUT as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from seasonkit import jobs, publish


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seasonkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example rb_features or weekly_stats")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="where to write the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"seasonkit-{args.job}").getOrCreate()
    if args.job in publish.PUBLISHERS:
        publish.PUBLISHERS[args.job](spark, args.tables, args.output)
    else:
        getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
