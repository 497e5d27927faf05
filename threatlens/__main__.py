"""Command line: run the nightly batch or the log-normalization stream.

    python -m threatlens nightly <tables_dir> <out_path> [--overwrite] [--no-tune] [--report <path>]
    python -m threatlens normalize-stream <in_dir> <feed_dir> <checkpoint> [--source NAME] [--every "1 second"]

or the same arguments after ``spark-submit --py-files threatlens.zip threatlens/__main__.py``.
The Spark session comes from the submitting environment (master, memory,
``spark.checkpoint.dir``); nothing here fixes cluster settings. The nightly
report is small (one row per report line), so printing it is safe.
"""

from __future__ import annotations

import argparse
import logging


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threatlens", description="Security analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    nightly = sub.add_parser("nightly", help="Consolidate, write, audit, report and tune the numeric forest.")
    nightly.add_argument("tables_dir", help="Folder with threat_incidents, threat_events and attack_records Parquet.")
    nightly.add_argument("out_path", help="Where the consolidated table is written.")
    nightly.add_argument("--overwrite", action="store_true", help="Replace a table an earlier run wrote there.")
    nightly.add_argument("--no-tune", action="store_true", help="Skip the forest search.")
    nightly.add_argument("--report", help="Write the report sections as JSON lines to this folder.")

    stream = sub.add_parser("normalize-stream", help="Normalize JSON-lines log files into the live feed as they land.")
    stream.add_argument("in_dir")
    stream.add_argument("feed_dir")
    stream.add_argument("checkpoint")
    stream.add_argument("--source", default="custom", help="Value of the feed's source column.")
    stream.add_argument("--every", default="1 second", help="Processing-time trigger interval.")
    stream.add_argument("--pattern", default="*.json", help="Glob of the log file names to read.")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"threatlens-{args.command}").getOrCreate()
    if args.command == "nightly":
        from threatlens.plans.batch import nightly_batch

        mode = "overwrite" if args.overwrite else "errorifexists"
        report = nightly_batch(spark, args.tables_dir, args.out_path, tune=not args.no_tune, mode=mode)
        if args.report:
            report.write.mode("errorifexists").json(args.report)
        else:
            for row in report.orderBy("section", "item").toLocalIterator():
                print(row.section, row.payload)
    else:
        from threatlens.plans.streams import normalize_log_folder

        query = normalize_log_folder(
            spark, args.in_dir, args.feed_dir, args.checkpoint, args.source, args.pattern,
            trigger={"processingTime": args.every},
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
