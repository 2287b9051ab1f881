"""Run one of the plans on a corpus, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser

from hitloom.llm import plans
from hitloom.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m hitloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for name, plan in inspect.getmembers(plans, inspect.isfunction):
        if plan.__module__ == plans.__name__:
            subparser = subparsers.add_parser(
                name, help=plan.__doc__.replace("%", "%%")
            )
            subparser.add_argument("--data", required=True, help="folder of the corpus")
            subparser.add_argument(
                "--output", required=True, help="new folder to write to"
            )
            subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
