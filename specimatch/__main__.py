"""Run one job from the command line, for example with spark-submit:

    spark-submit -m specimatch enrollment_report --tables /data/lab --as-of now

The result is written as parquet to --out, or shown when no --out is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from specimatch.jobs import catalogue


def main(argv: list[str] | None = None) -> None:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="specimatch")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder of the source tables")
    parser.add_argument("--as-of", help="local run time 'yyyy-MM-dd HH:mm:ss' or 'now'")
    parser.add_argument("--start", help="local window start for range jobs")
    parser.add_argument("--end", help="local window end for range jobs")
    parser.add_argument("--output-dir", help="folder for the job's own tables and files")
    parser.add_argument("--events-path", help="ingested event table partitioned by in_lab_date")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    for name, value in (("as_of", args.as_of), ("start", args.start), ("end", args.end),
                        ("output_dir", args.output_dir), ("events_path", args.events_path)):
        if value is not None:
            if name not in accepted:
                parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
            kwargs[name] = value
    spark = (
        SparkSession.builder.appName(f"specimatch-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
