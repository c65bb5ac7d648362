"""Command line: run the order load, once or as a stream, or cut an extract.

    python -m orderloom load --inbox PATH --table PATH --run-ts "2024-06-01 00:00:00" [--quarantine PATH]
    python -m orderloom stream --inbox PATH --table PATH --outputs PATH --checkpoint PATH [--every "10 seconds"]
    python -m orderloom extract --export PATH --out PATH [--rows 100]

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, executors, ``spark.checkpoint.dir``) come from spark-submit
or spark-defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orderloom.plans import extract, load
from orderloom.streaming.load_stream import StreamingLoad


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderloom")
    jobs = parser.add_subparsers(dest="job", required=True)
    run = jobs.add_parser("load", help="load every inbox object into the order table")
    run.add_argument("--inbox", required=True)
    run.add_argument("--table", required=True)
    run.add_argument("--run-ts", required=True, help="processed_at of written rows, UTC")
    run.add_argument("--quarantine")
    stream = jobs.add_parser("stream", help="load inbox objects as they arrive")
    stream.add_argument("--inbox", required=True)
    stream.add_argument("--table", required=True)
    stream.add_argument("--outputs", required=True, help="folder for the quarantine, the audit and the tier counts")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", help="keep running at this interval; without it, load what is there and stop")
    cut = jobs.add_parser("extract", help="cut the first N rows of the Latin-1 export as a UTF-8 CSV")
    cut.add_argument("--export", required=True)
    cut.add_argument("--out", required=True)
    cut.add_argument("--rows", type=int, default=100)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderloom-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.job == "load":
        result = load.load_orders(spark, args.inbox, args.table, args.run_ts, quarantine_location=args.quarantine)
        print(f"published version {result.version} of {args.table}")
    elif args.job == "stream":
        query = StreamingLoad(spark, args.inbox, args.table, args.outputs, args.checkpoint)
        query.start({"processingTime": args.every} if args.every else None).awaitTermination()
        print(f"loaded the objects of {args.inbox}")
    else:
        extract.prepare_extract(spark, args.export, args.out, n=args.rows)
        print(f"wrote {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
