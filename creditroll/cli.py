"""Run a job. Command-line arguments are derived from the job's function signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql.streaming import StreamingQuery

from creditroll.jobs import TOPICS
from creditroll.runtime.scratch import scratch_scope
from creditroll.runtime.session import get_or_create_session

Topics = Mapping[str, Sequence[Callable]]


def main(argv: Sequence[str] | None = None, topics: Topics = TOPICS) -> None:
    args = vars(build_parser(topics).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creditroll").setLevel(logging.INFO)

    with scratch_scope():
        result = job(get_or_create_session(), **args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=False)


def build_parser(topics: Topics) -> argparse.ArgumentParser:
    formatter_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="creditroll",
        description=__doc__,
        epilog=_format_job_overview(topics),
        **formatter_kwargs,
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in chain.from_iterable(topics.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=_get_job_doc(job), **formatter_kwargs
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add required job parameters as positional arguments and those with defaults as options."""
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type, *_other_types = typing.get_args(parameter.annotation) or [
            parameter.annotation
        ]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = (
                None if parameter.default is None else f"default: {parameter.default}"
            )
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )


def _format_job_overview(topics: Topics) -> str:
    return "\n\n".join(
        "\n".join(
            [
                topic,
                *(
                    f"  {job.__name__:31}{_get_job_doc(job).splitlines()[0]}"
                    for job in jobs
                ),
            ]
        )
        for topic, jobs in topics.items()
    )


def _get_job_doc(job: Callable) -> str:
    return inspect.getdoc(job) or job.__name__
