"""Command-line interface: ``python -m syncline.llm REPORT INPUT OUTPUT`` writes one report as Parquet."""

import argparse

from syncline.llm.queries import REPORTS
from syncline.session import build_session

parser = argparse.ArgumentParser(
    prog="syncline.llm", description="Apply one corpus operator to a folder of tables."
)
commands = parser.add_subparsers(required=True, metavar="REPORT")
for report in REPORTS:
    command = commands.add_parser(report.__name__, help=report.__doc__)
    command.add_argument("input", help="folder with the tables to read")
    command.add_argument("output", help="new folder for the result")
    command.set_defaults(report=report)

if __name__ == "__main__":
    args = parser.parse_args()
    args.report(build_session(), args.input).write.parquet(args.output)
