"""Command line: run the daily job or an incremental ingest.

    python -m cartwheel daily-run --source DIR --warehouse DIR [--start YYYYMMDD --end YYYYMMDD]
    python -m cartwheel ingest --source DIR --raw DIR [--start YYYYMMDD --end YYYYMMDD]

The source folder holds event_export, export_shards and load_requests as
Parquet. Spark settings come from spark-submit or the environment as usual.
"""

from __future__ import annotations

import argparse
import json
import sys

from cartwheel.plans.daily_run import daily_run
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START, incremental_ingest
from cartwheel.session import build_session
from cartwheel.sources.export import read_export, read_shards
from cartwheel.sources.raw import RawTable


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="ingest, rebuild the marts and publish the reports")
    run.add_argument("--warehouse", required=True)
    ing = sub.add_parser("ingest", help="load the missing days of a range into the raw table")
    ing.add_argument("--raw", required=True)
    for p in (run, ing):
        p.add_argument("--source", required=True)
        p.add_argument("--start", default=DEFAULT_START)
        p.add_argument("--end", default=DEFAULT_END)
    args = parser.parse_args(argv)

    spark = build_session("cartwheel")
    if args.command == "daily-run":
        stages = daily_run(spark, args.source, args.warehouse, args.start, args.end)
        for stage, no, status, rows in stages:
            print(json.dumps({"stage": stage, "stage_no": no, "status": status, "rows_written": rows}))
        return 0 if all(s[2] == "ok" for s in stages) else 1
    result = incremental_ingest(
        spark, read_export(spark, args.source), read_shards(spark, args.source), RawTable(spark, args.raw), args.start, args.end
    )
    print(
        json.dumps(
            {
                "days_requested": len(result.days_requested),
                "days_loaded": len(result.days_loaded),
                "days_skipped": len(result.days_skipped),
                "rows_written": result.rows_written,
            }
        )
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
