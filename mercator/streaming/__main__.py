"""Run one delivery stream from the command line (also as a `spark-submit` main file).

    python -m mercator.streaming year_count --landing /landing/trade --state /work/year-count
    python -m mercator.streaming arrival_day --landing /landing/trade --state /work/days --tables /data/trade
    python -m mercator.streaming quarantine --landing /landing/trade --state /work/quarantine --once

Without `--once` the stream keeps running, picking up deliveries every
`--every` seconds; with it, it processes what has landed and stops. Either
way it can be stopped and started again from the same `--state` folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from mercator.session import apply_recommended_conf
from mercator.sources.tables import trade_files
from mercator.streaming.deliveries import (
    FILES_PER_BATCH,
    ArrivalDayStream,
    CountryCountStream,
    FlowCountStream,
    MinMaxStream,
    QuarantineStream,
    TradeBalanceStream,
    YearCountStream,
)

STREAMS = ("year_count", "flow_count", "country_count", "minmax", "trade_balance", "arrival_day", "quarantine")


def build(spark: SparkSession, name: str, state: str, tables: str | None, country: str):
    if name == "year_count":
        return YearCountStream(spark, state)
    if name == "flow_count":
        return FlowCountStream(spark, state)
    if name == "country_count":
        return CountryCountStream(spark, state, country)
    if name == "minmax":
        return MinMaxStream(spark, state)
    if name == "trade_balance":
        return TradeBalanceStream(spark, state)
    if name == "arrival_day":
        if not tables:
            raise SystemExit("arrival_day needs --tables for the file manifest")
        return ArrivalDayStream(spark, state, trade_files(spark, tables))
    return QuarantineStream(spark, state)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mercator.streaming", description="Run a delivery stream.")
    parser.add_argument("stream", choices=STREAMS)
    parser.add_argument("--landing", required=True, help="folder (or glob) where deliveries land")
    parser.add_argument("--state", required=True, help="folder for the checkpoint and the result table")
    parser.add_argument("--tables", help="tables folder holding trade_files.parquet (arrival_day)")
    parser.add_argument("--country", default="Brazil", help="country of the country_count stream")
    parser.add_argument("--format", default="parquet", choices=("parquet", "text"))
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--every", type=int, default=30, help="seconds between batches when running on")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"mercator-stream-{args.stream}").getOrCreate()
    apply_recommended_conf(spark)
    job = build(spark, args.stream, args.state, args.tables, args.country)
    options = {"once": args.once, "files_per_batch": args.files_per_batch}
    if args.format != "parquet":
        if args.stream in ("arrival_day", "quarantine"):
            parser.error(f"{args.stream} needs the line and file ids of Parquet deliveries")
        options["fmt"] = args.format
    if not args.once:
        options["every_seconds"] = args.every
    job.start(args.landing, **options).awaitTermination()
    if args.once:
        job.result().show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
