"""Run one job from the command line (also as a `spark-submit` main file).

    python -m mercator year_count_report --tables /data/trade --output /reports/years
    python -m mercator country_year_range_report --tables /data/trade country=Chile year=2015
    python -m mercator all_reports_batch --tables /data/trade output_root=/reports/run-1
    python -m mercator delivered_text_reports --text "/landing/2016-*.csv" output_root=/reports/2016
    python -m mercator delivered_text_reports --text /landing reports=year_count_report,flow_count_report
    python -m mercator sort_stored_maxima --text /reports/2016/yearly --output /reports/2016/highest-first
    python -m mercator incremental_minmax_merge --tables /data/trade store_dir=/work/ranges cutoff=2018-07-01T00:00

Extra `name=value` arguments become keyword arguments of the job. Jobs that
take an `output` write there; otherwise the first rows are shown, or the
whole result is stored as Parquet with `--save`.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from mercator import jobs
from mercator.session import apply_recommended_conf


# What a job reads: the name of its second parameter.
INPUTS = {"tables_dir": "--tables", "text_path": "--text", "report_path": "--text"}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and name != "trades"
        and list(inspect.signature(fn).parameters)[0] == "spark" and _input_of(fn) in INPUTS
    }


def _input_of(fn) -> str:
    return list(inspect.signature(fn).parameters)[1]


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="mercator", description="Run a trade analytics job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", help="folder holding trade_lines.parquet and the other tables")
    parser.add_argument("--text", help="text files or a folder of them, for jobs that read delivered or stored text")
    parser.add_argument("--output", help="output folder, for jobs that write one")
    parser.add_argument("--save", help="store the returned rows as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when nothing is written")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    args = parser.parse_intermixed_args(argv)

    fn = registry[args.job]
    accepted, option = inspect.signature(fn).parameters, INPUTS[_input_of(fn)]
    source = args.tables if option == "--tables" else args.text
    if not source:
        parser.error(f"{args.job} needs {option}")
    kwargs = dict(p.split("=", 1) for p in args.params)
    for key, value in list(kwargs.items()):
        if key not in accepted:
            parser.error(f"{args.job} has no parameter {key!r}")
        default = accepted[key].default
        if isinstance(default, datetime):
            moment = datetime.fromisoformat(value)
            kwargs[key] = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
        elif isinstance(default, bool):
            kwargs[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            kwargs[key] = int(value)
        elif isinstance(default, float):
            kwargs[key] = float(value)
        elif isinstance(default, (tuple, list)):
            kwargs[key] = tuple(type(default[0])(v) for v in value.split(","))
    if args.output:
        if "output" not in accepted:
            parser.error(f"{args.job} does not write an output folder")
        kwargs["output"] = args.output

    spark = SparkSession.builder.appName(f"mercator-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = fn(spark, source, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    elif not args.output:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
