"""Command-line interface with one subcommand for each job, stream and report.

Results are written to stdout as JSON Lines, or to a new Parquet directory with --output.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.cli import answers, batch, streams
from fareline.cli.options import Command
from fareline.session import build_session

log = logging.getLogger("fareline")

MAX_PRINTED_ROWS = 200_000

COMMANDS: tuple[Command, ...] = (*batch.COMMANDS, *streams.COMMANDS, *answers.COMMANDS)


def build_parser() -> ArgumentParser:
    """Build the parser, using each handler's name and docstring as its subcommand name and help."""
    parser = ArgumentParser(prog="fareline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.run.__name__.replace("_", "-")
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for add_options in command.options:
            add_options(subparser)
        subparser.add_argument(
            "--output", metavar="DIR", help="write the result here as Parquet"
        )
        subparser.set_defaults(run=command.run)
    return parser


def _write_result(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
        return
    json_df = result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    rows = json_df.take(MAX_PRINTED_ROWS + 1)
    if len(rows) > MAX_PRINTED_ROWS:
        raise ValueError(
            f"the result has more than {MAX_PRINTED_ROWS} rows, so it needs --output"
        )
    for (line,) in rows:
        print(line)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Invalid input logs an error and returns 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            _write_result(result, args.output)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
