"""Command-line interface: ``python -m stayledger.llm <job> <folder>`` prints or saves a corpus job's result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from stayledger.llm import queries
from stayledger.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stayledger.llm", description="Run a job on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            job_parser = subparsers.add_parser(name, help=job.__doc__)
            job_parser.set_defaults(job=job)
            job_parser.add_argument(
                "folder", help="folder with documents.parquet or embeddings.parquet"
            )
            job_parser.add_argument(
                "--save",
                metavar="DIR",
                help="write the result to this new folder as Parquet",
            )
    options = parser.parse_args(argv)
    result_df = options.job(session_builder().getOrCreate(), options.folder)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
