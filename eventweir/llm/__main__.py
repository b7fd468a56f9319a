"""Run one corpus job over a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from eventweir.llm import queries
from eventweir.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventweir.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--save",
            help="write the result to this Parquet path instead of showing its first rows",
        )
    options = parser.parse_args(argv)
    result_df = options.job(build_session(), options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
