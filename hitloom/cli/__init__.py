"""CLI entry point for ``python -m hitloom`` and ``spark-submit hitloom/__main__.py``."""

import re
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import PySparkException

from hitloom.cli import analysing, consuming, maintaining, producing
from hitloom.cli.commands import Command
from hitloom.session import build_session

COMMANDS = [
    member
    for module in (producing, consuming, maintaining, analysing)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        args.handler(build_session(f"hitloom {args.command}"), args)
    except (PySparkException, ValueError) as error:
        # Spark has already logged the stack traces, so report only the root cause (innermost error).
        causes = re.findall(r"\[[A-Z_.]{4,}\] .*", str(error)) or [str(error)]
        parser.exit(1, f"hitloom: error: {causes[-1]}\n")


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hitloom", description="Web-request pipelines on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.handler.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(handler=command.handler)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    return parser
