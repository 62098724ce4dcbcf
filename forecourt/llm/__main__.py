"""Entry point for ``python -m forecourt.llm``: run a corpus job on a dataset directory and write its output."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from forecourt.llm.jobs import JOBS
from forecourt.session import create_cluster_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m forecourt.llm", description="Spark jobs for training corpora."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the dataset folder"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for flag, settings in options.items():
            subparser.add_argument(flag, default=argparse.SUPPRESS, **settings)
    args = vars(parser.parse_args(argv))
    name = args.pop("job")
    JOBS[name].run(create_cluster_session(f"forecourt {name}"), **args)


if __name__ == "__main__":
    main()
