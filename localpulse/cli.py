"""Command line for scheduled runs, e.g. ``spark-submit localpulse/cli.py refresh --source ... --target ...``.

Commands:

- ``refresh``: full refresh of the warehouse (``--layout dashboard`` for year folders and city clustering);
- ``validate``: refresh, then print the key checks;
- ``query NAME``: run a dashboard or report query over a raw source folder or a written warehouse and write the
  result as Parquet (``--out``) or print it;
- ``stream NAME``: run a stream job once over the files present, or keep it running with ``--trigger``.

Raw exports are Parquet files in the ``--source`` folder unless ``--format`` and ``--location`` say otherwise:
``--format tips=csv --location tips=/inbox/tips.csv --format reviews=jdbc --location reviews=jdbc:postgresql://...``.
Parameters of a query are passed as ``--param key=value`` (``pair`` takes two codes separated by a comma,
``year`` an integer).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from localpulse.plans import dashboards, deduplicate, refresh, reports
from localpulse.plans.warehouse import Warehouse
from localpulse.session import build_session
from localpulse.sources.layout import DASHBOARD_LAYOUT, REFRESH_LAYOUT
from localpulse.sources.raw import RawExports
from localpulse.streaming import facts

QUERY_MODULES = (dashboards, reports, deduplicate)
STREAMS = {
    name: getattr(facts, name)
    for name in ("stream_visit_fact", "stream_tip_counts", "stream_review_fact", "stream_daily_review_stats",
                 "stream_business_totals", "stream_business_dimension")
}


def _query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def _params(pairs: list[str], fn) -> dict[str, object]:
    accepted = inspect.signature(fn).parameters
    params: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key not in accepted:
            raise SystemExit(f"{fn.__name__} takes no parameter {key!r}")
        if key == "pair":
            params[key] = tuple(v.strip() for v in value.split(","))
        elif key == "year":
            params[key] = int(value)
        else:
            params[key] = value
    return params


def _source(spark: SparkSession, args) -> object:
    """A written warehouse, or the raw exports: their folder, or the exports read in the formats given."""
    if getattr(args, "warehouse", None):
        return Warehouse.load(spark, args.warehouse)
    formats = dict(pair.split("=", 1) for pair in args.format)
    locations = dict(pair.split("=", 1) for pair in args.location)
    return RawExports.read(spark, args.source, formats, locations) if formats or locations else args.source


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="localpulse")
    commands = parser.add_subparsers(dest="command", required=True)

    run_refresh = commands.add_parser("refresh", help="full refresh of the warehouse")
    run_refresh.add_argument("--source", required=True)
    run_refresh.add_argument("--target", required=True)
    run_refresh.add_argument("--layout", choices=("plain", "dashboard"), default="plain")

    run_validate = commands.add_parser("validate", help="refresh, then print the key checks")
    run_validate.add_argument("--source", required=True)
    run_validate.add_argument("--target", required=True)

    run_query = commands.add_parser("query", help="run one query")
    run_query.add_argument("name")
    run_query.add_argument("--source", help="folder of raw exports")
    run_query.add_argument("--warehouse", help="folder of a written warehouse (dashboards only)")
    run_query.add_argument("--param", action="append", default=[])
    run_query.add_argument("--out", help="write the result as Parquet here instead of printing it")

    for command in (run_refresh, run_validate, run_query):
        command.add_argument("--format", action="append", default=[], metavar="EXPORT=FORMAT",
                             help="format of one raw export, e.g. tips=csv; parquet unless given")
        command.add_argument("--location", action="append", default=[], metavar="EXPORT=PATH",
                             help="where one raw export stands, if not in the source folder; a URL for format jdbc")

    run_stream = commands.add_parser("stream", help="run one stream job")
    run_stream.add_argument("name", choices=sorted(STREAMS))
    run_stream.add_argument("--source", required=True)
    run_stream.add_argument("--work", required=True, help="shared folder for the output and the checkpoint")
    run_stream.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    run_stream.add_argument("--trigger", help='processing-time trigger such as "1 minute"; default: run once')

    args = parser.parse_args(argv)
    spark = spark or build_session()

    if args.command == "refresh":
        layout = DASHBOARD_LAYOUT if args.layout == "dashboard" else REFRESH_LAYOUT
        refresh.refresh_from_exports(spark, _source(spark, args), args.target, layout).show(truncate=False)
    elif args.command == "validate":
        refresh.validate_warehouse_keys(spark, _source(spark, args), args.target).show(truncate=False)
    elif args.command == "query":
        if not (args.source or args.warehouse):
            parser.error("query needs --source or --warehouse")
        fn = _query(args.name)
        result = fn(spark, _source(spark, args), **_params(args.param, fn))
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(truncate=False)
    else:
        result = STREAMS[args.name](spark, args.source, work=args.work, fmt=args.format, trigger=args.trigger)
        if args.trigger:
            spark.streams.awaitAnyTermination()
        else:
            result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
