"""Command-line interface for listing and running jobs."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import plans
from tallyhouse.session import build_session

# Option parsers, keyed by the job parameter's type annotation.
_PARSERS = {int: int, float: float, date: date.fromisoformat, str | None: str}


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name.

    Searches ``modules`` if given, otherwise every module in ``plans``.
    """
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    jobs = {}
    for module in modules or [
        importlib.import_module(entry.name) for entry in plan_modules
    ]:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            signature = inspect.signature(function)
            has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                is_public
                and has_job_params
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return jobs


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one of the shop's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs(*modules).items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--output", help="new folder for the result; else it is previewed"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS[parameter.annotation],
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(*modules).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    cores = options.pop("local")
    result = job(build_session(cores), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
