"""Shared CLI option groups and helpers that build objects from the parsed arguments."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.load_requests import PUBLICATION_LAG_MONTHS
from fareline.periods import REPORTING_PERIOD, Period
from fareline.sources.lake import Lake
from fareline.sources.topics import RIDE_TOPIC, FolderTopic, KafkaTopic, Topic
from fareline.sources.warehouses import FolderWarehouse, JdbcWarehouse, Warehouse

AddOptions = Callable[[ArgumentParser], object]

# Read credentials from environment variables to keep them out of the process list.
_JDBC_ENV_VARS = {"user": "FARELINE_JDBC_USER", "password": "FARELINE_JDBC_PASSWORD"}


class Command(NamedTuple):
    """A subcommand's handler and options."""

    run: Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]
    options: Sequence[AddOptions]


def argument(*names: str, **kwargs: Any) -> AddOptions:
    """Return a callback that calls ``add_argument`` on a parser with the given arguments."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def lake_options(parser: ArgumentParser) -> None:
    """Add options for the lake root and per-layer path overrides."""
    parser.add_argument(
        "--lake", required=True, metavar="DIR", help="root folder of the lake"
    )
    for layer in fields(Lake):
        parser.add_argument(
            f"--{layer.name}", metavar="DIR", help=f"default: LAKE/{layer.name}"
        )


def lake_from_args(args: Namespace) -> Lake:
    """Build a ``Lake`` from the parsed ``lake_options``."""
    overrides = {layer.name: getattr(args, layer.name) for layer in fields(Lake)}
    return replace(
        Lake.under(args.lake),
        **{name: path for name, path in overrides.items() if path},
    )


def month_options(parser: ArgumentParser) -> None:
    """Add options for selecting the month to load."""
    parser.add_argument(
        "--month", metavar="YYYY-MM", help="default: LAG months before the run"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    parser.add_argument(
        "--lag", type=int, default=PUBLICATION_LAG_MONTHS, help="default: %(default)s"
    )


def period_options(parser: ArgumentParser) -> None:
    """Add options for the pickup date range included in the marts."""
    for name, day in (
        ("first", REPORTING_PERIOD.first),
        ("last", REPORTING_PERIOD.last),
    ):
        parser.add_argument(
            f"--{name}-day",
            type=date.fromisoformat,
            default=day,
            help="default: %(default)s",
        )


def period_from_args(args: Namespace) -> Period:
    """Build a ``Period`` from the parsed ``period_options``."""
    return Period(args.first_day, args.last_day)


def warehouse_options(parser: ArgumentParser) -> None:
    """Add the option to publish to a JDBC database instead of the warehouse directory."""
    env_var_names = " and ".join(_JDBC_ENV_VARS.values())
    parser.add_argument(
        "--jdbc-url", help=f"publish to this database, as {env_var_names} say"
    )


def warehouse_from_args(spark: SparkSession, args: Namespace) -> Warehouse:
    """Build a ``Warehouse`` from the parsed ``warehouse_options``."""
    if not args.jdbc_url:
        return FolderWarehouse(spark, lake_from_args(args).warehouse)
    credentials = {
        key: os.environ[name]
        for key, name in _JDBC_ENV_VARS.items()
        if name in os.environ
    }
    return JdbcWarehouse(spark, args.jdbc_url, credentials)


def topic_options(parser: ArgumentParser) -> None:
    """Add options for using Kafka instead of the landing zone's ``topic`` directory."""
    parser.add_argument(
        "--kafka", metavar="HOST:PORT", help="default: the folder LANDING/topic"
    )
    parser.add_argument("--topic", default=RIDE_TOPIC, help="default: %(default)s")


def topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    """Build a ``Topic`` from the parsed ``topic_options``."""
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic)
    return FolderTopic(
        spark, f"{lake_from_args(args).landing}/topic", args.topic
    ).create()
