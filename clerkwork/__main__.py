"""Run a job from the command line: ``python -m clerkwork JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from clerkwork.catalog import get_all_jobs
from clerkwork.session import build_session


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option for each parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="clerkwork", description="Back-office data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; by default it is previewed",
        )
        _add_options(subparser, job_fn)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("clerkwork").setLevel(logging.INFO)
    result_df = jobs[job_name](build_session(job_name), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def _add_options(parser: argparse.ArgumentParser, job_fn: Callable) -> None:
    for parameter in list(inspect.signature(job_fn).parameters.values())[2:]:
        annotation = parameter.annotation
        candidate_types = (
            get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
        )
        if kwargs := next(filter(None, map(_argument_kwargs, candidate_types)), None):
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}",
                **kwargs,
            )


def _argument_kwargs(kind: object) -> dict | None:
    if kind is bool:
        return {"action": "store_true"}
    if kind in (str, int, float):
        return {"type": kind}
    if get_origin(kind) is Sequence:
        return {"type": get_args(kind)[0], "nargs": "+"}
    return None


if __name__ == "__main__":
    main()
