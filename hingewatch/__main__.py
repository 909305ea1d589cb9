"""Command-line entry for the batch and stream jobs.

    python -m hingewatch full-refresh --source DIR --warehouse DIR
    python -m hingewatch load-csv --landing DIR --warehouse DIR
    python -m hingewatch stream --warehouse DIR (--kafka HOST:PORT | --folder DIR) [--once]
    python -m hingewatch report --source DIR [--start D --end D --region R --model M --type T]

On a cluster, pass this file to ``spark-submit`` with the package in ``--py-files``.

``full-refresh`` exits with status 2 when a quality check fails (after the
marts are published).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _date(text: str | None):
    return dt.date.fromisoformat(text) if text else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hingewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    fr = sub.add_parser("full-refresh", help="reload raw tables, rebuild marts, run checks")
    fr.add_argument("--source", required=True, help="folder of the four raw Parquet tables")
    fr.add_argument("--warehouse", required=True)
    lc = sub.add_parser("load-csv", help="load CSV landing folders, then rebuild and check")
    lc.add_argument("--landing", required=True, help="folder with one CSV folder per raw table")
    lc.add_argument("--warehouse", required=True)
    st = sub.add_parser("stream", help="ingest both topics and refresh the summary per batch")
    st.add_argument("--warehouse", required=True)
    st.add_argument("--kafka")
    st.add_argument("--folder", help="recorded topic folder instead of Kafka")
    st.add_argument("--once", action="store_true", help="drain what is available, then stop")
    cp = sub.add_parser("compact", help="merge the small files that the stream left")
    cp.add_argument("--warehouse", required=True)
    rp = sub.add_parser("report", help="print the dashboard answers for one selection")
    rp.add_argument("--source", required=True)
    for flag in ("--start", "--end", "--region", "--model", "--type"):
        rp.add_argument(flag)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"hingewatch-{args.command}").getOrCreate()
    from hingewatch.operators.quality import QualityCheckFailed
    from hingewatch.plans import refresh

    if args.command == "full-refresh":
        from hingewatch.sources.tables import load_raw

        try:
            refresh.full_refresh(spark, load_raw(spark, args.source), refresh.Warehouse(args.warehouse))
        except QualityCheckFailed as err:
            print(err, file=sys.stderr)
            return 2
    elif args.command == "load-csv":
        from hingewatch import schemas

        wh = refresh.Warehouse(args.warehouse)
        folders = {name: f"{args.landing.rstrip('/')}/{name}" for name in schemas.RAW_SCHEMAS}
        refresh.load_raw_csv(spark, folders, wh).show()
        refresh.publish_marts(spark, wh)
        if refresh.run_quality_checks(spark, wh):
            return 2
    elif args.command == "stream":
        from hingewatch.sources.messages import kafka_stream, recorded_stream

        messages = (kafka_stream(spark, args.kafka) if args.kafka
                    else recorded_stream(spark, args.folder))
        query = refresh.stream_refresh(spark, messages, refresh.Warehouse(args.warehouse),
                                       available_now=args.once)
        if query is not None:
            query.awaitTermination()
    elif args.command == "compact":
        from hingewatch.session import configure
        from hingewatch.streaming.compaction import compact_landing

        compact_landing(configure(spark), refresh.Warehouse(args.warehouse).landing).show(1000, truncate=False)
    elif args.command == "report":
        from hingewatch.operators.filters import Filters
        from hingewatch.plans.jobs import fleet_report

        filters = Filters(start=_date(args.start), end=_date(args.end), region=args.region,
                          model=args.model, device_type=args.type)
        for row in fleet_report(spark, args.source, filters).collect():
            print(row.section, row.rows, row.payload)
    return 0


if __name__ == "__main__":
    sys.exit(main())
