"""The `haulsight` CLI: list jobs, run a job, run a full refresh, or query published tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from haulsight.catalog import Job, all_jobs
from haulsight.plans.published import query_published
from haulsight.plans.refresh import full_refresh
from haulsight.runtime import build_session
from haulsight.sources.tables import SHIPMENT_FORMATS, write_parquet

_FORMAT_HELP = "csv-lines is CSV without line breaks inside records, of which many tasks can read one file"
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
}
_OPTION_HELP = {
    "output": "folder for the job's tables; a rerun continues from them",
    "landing": "folder in which input files arrive",
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return full_refresh(
        spark,
        arguments.input,
        arguments.output,
        arguments.format,
        arguments.coerce_dates,
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return query_published(spark, arguments.published, arguments.statement)


def _run_job(job: Job, spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result = job(
        spark,
        arguments.data,
        **{
            option.name: getattr(arguments, option.name)
            for option in _get_job_options(job)
        },
    )
    return (
        write_parquet(result, f"{arguments.save}/{arguments.command}_result")
        if arguments.save
        else result
    )


def _iter_error_causes(error: Py4JJavaError) -> Iterator[str]:
    """Yield the first line of each exception in a JVM error's cause chain, without stack traces."""
    cause = error.java_exception
    while cause is not None:
        yield cause.toString().partition("\n")[0]
        cause = cause.getCause()


def build_job_parser(
    program: str, description: str, jobs: Mapping[str, Job]
) -> tuple[argparse.ArgumentParser, Callable[..., argparse.ArgumentParser]]:
    """Return a parser with a subcommand per job and an option per job parameter, and a function to add subcommands."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit or the Spark defaults name none"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )

    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    add_command = partial(subparsers.add_parser, parents=[common_parser])
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        job_parser = add_command(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        job_parser.add_argument(
            "--data",
            required=True,
            help="folder of the input tables, each as NAME.parquet",
        )
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help=f"write the whole result to FOLDER/{name}_result",
        )
        for option in _get_job_options(job):
            type_kwargs = _OPTION_KWARGS_BY_TYPE.get(option.annotation, {})
            help_text = _OPTION_HELP.get(option.name, "default: %(default)s")
            job_parser.add_argument(
                f"--{option.name}",
                default=option.default,
                help=help_text,
                **type_kwargs,
            )
        job_parser.set_defaults(action=partial(_run_job, job))
    return parser, add_command


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for the freight jobs and the `refresh` and `query` subcommands."""
    parser, add_command = build_job_parser(
        "haulsight", "Freight analytics on Apache Spark.", all_jobs()
    )
    refresh_parser = add_command(
        "refresh", help="Publish everything from one file of raw orders."
    )
    refresh_parser.add_argument(
        "--input", required=True, help="file or folder of raw orders"
    )
    refresh_parser.add_argument(
        "--format", choices=SHIPMENT_FORMATS, default="parquet", help=_FORMAT_HELP
    )
    refresh_parser.add_argument(
        "--coerce-dates",
        action="store_true",
        help="accept text and timestamps as dates",
    )
    refresh_parser.add_argument(
        "--output", required=True, help="folder under which the outputs are replaced"
    )
    refresh_parser.set_defaults(action=_refresh)

    query_parser = add_command(
        "query", help="Query published orders without cleaning them again."
    )
    query_parser.add_argument(
        "--published",
        required=True,
        help="output folder of a refresh or of a table load",
    )
    query_parser.add_argument(
        "--statement",
        help="Spark SQL on freight_orders (default: the eight standing reports)",
    )
    query_parser.set_defaults(action=_query)
    return parser


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run a command and show the first rows of its result. On invalid input, print an error and exit with status 1."""
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.action(build_session(arguments.master), arguments).show(
            arguments.show, truncate=120
        )
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"haulsight: {error}\n")
    except Py4JJavaError as error:
        parser.exit(
            1, "".join(f"haulsight: {cause}\n" for cause in _iter_error_causes(error))
        )


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)
