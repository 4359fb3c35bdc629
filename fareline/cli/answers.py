"""Read-only subcommands for reports and queries."""

from argparse import Namespace
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareline.cli.options import (
    AddOptions,
    Command,
    argument,
    lake_from_args,
    lake_options,
)
from fareline.plans.lake_reader import LakeReader
from fareline.plans.serving import REPORTS, ROW_LEVEL_REPORTS, UNDATED_REPORTS
from fareline.queries.catalog import QUERIES


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a dashboard, insight, model or audit report against the stored tables."""
    if args.name in UNDATED_REPORTS and (args.date_from or args.date_to):
        raise ValueError(f"the report {args.name} takes no dates")
    if args.name in ROW_LEVEL_REPORTS and not args.output:
        raise ValueError(
            f"the report {args.name} has a row for each ride, so it needs --output"
        )
    return REPORTS[args.name](
        LakeReader(spark, lake_from_args(args), args.date_from, args.date_to)
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the views taxi, weather, zones, kpi_daily and weather_daily."""
    LakeReader(spark, lake_from_args(args)).register_views()
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any job, audit or model over an extract, without a lake."""
    return QUERIES[args.name](spark, args.extract)


def _name_argument(names: Collection[str]) -> AddOptions:
    return argument("name", choices=names, metavar="NAME", help="one of %(choices)s")


_DATE_OPTIONS = [
    argument(
        f"--date-{bound}",
        type=date.fromisoformat,
        help="bounds the days that are reported",
    )
    for bound in ("from", "to")
]

COMMANDS = (
    Command(report, [_name_argument(REPORTS), lake_options, *_DATE_OPTIONS]),
    Command(sql, [argument("statement"), lake_options]),
    Command(query, [_name_argument(QUERIES), argument("extract")]),
)
