"""Parses the command line and runs one command in a Spark session."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from forecourt.cli.commands import COMMANDS
from forecourt.session import create_cluster_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` and print its summary. Exits with a non-zero status on failure."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    summary = COMMANDS[name].run(
        create_cluster_session(f"forecourt {name}"), argparse.Namespace(**options)
    )
    if summary is not None:
        print(f"{name}: {summary}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Spark jobs and reports for used-car adverts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for flag, settings in command.options:
            subparser.add_argument(flag, **settings)
    return parser
