"""Command line: ``python -m pvtables <command> ...`` (or through spark-submit).

Commands
  report       build the safety report from a Parquet table or a CSV folder
               and write its four tables
  ingest-csv   load delivered CSV files into a typed table and a quarantine
  merge        merge daily deliveries into a curated table keyed by record_id
  dedup        write the AE table with one row per record
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from pvtables.operators.quality import dedup_records
from pvtables.plans.report import build_report, write_report
from pvtables.sources.csvfiles import load_deliveries
from pvtables.sources.tables import ae_input
from pvtables.streaming.merge import merge_days


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pvtables", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="build and write the safety report")
    rep.add_argument("--input", required=True, help="Parquet table or folder of CSV deliveries")
    rep.add_argument("--output", required=True, help="folder for table_1 .. table_4")
    rep.add_argument("--dedup", action="store_true", help="keep one row per record_id first")
    rep.add_argument("--format", default="parquet", help="output format")
    rep.add_argument("--input-format", choices=["csv", "parquet"], default=None, help="how to read --input")
    ing = sub.add_parser("ingest-csv", help="load delivered CSV files")
    ing.add_argument("--input", required=True)
    ing.add_argument("--records", required=True)
    ing.add_argument("--quarantine", required=True)
    mer = sub.add_parser("merge", help="merge daily deliveries into a curated table")
    mer.add_argument("--input", required=True)
    mer.add_argument("--target", required=True)
    mer.add_argument("--through", type=dt.date.fromisoformat, default=None)
    ded = sub.add_parser("dedup", help="write the AE table with one row per record")
    ded.add_argument("--input", required=True)
    ded.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pvtables-{args.command}").getOrCreate()
    if args.command == "report":
        report = build_report(spark, args.input, dedup=args.dedup, source_format=args.input_format)
        write_report(report, args.output, args.format)
    elif args.command == "ingest-csv":
        load_deliveries(spark, args.input, args.records, args.quarantine)
    elif args.command == "merge":
        merged = merge_days(spark, ae_input(spark, args.input), args.target, through=args.through)
        print(f"merged {len(merged)} day(s)")
    elif args.command == "dedup":
        dedup_records(ae_input(spark, args.input)).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
