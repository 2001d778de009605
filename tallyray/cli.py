"""Command-line interface: ``python -m tallyray JOB INPUT [--output FOLDER] [--set NAME=VALUE]``."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyray import plans, streaming
from tallyray.runtime import build_session
from tallyray.sources.outputs import OutputFolder


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs


def find_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find a module's public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(
    arguments: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """List the jobs, describe one, or run one and show the first rows of its result."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(prog="tallyray", description=main.__doc__)
    parser.add_argument("job", nargs="?", help="the job; leave it out to list them all")
    parser.add_argument(
        "input", nargs="?", help="the folder to read; leave it out to describe the job"
    )
    parser.add_argument("--output", help="the folder for the job's tables")
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        help="a job parameter, as NAME=VALUE",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    options = parser.parse_args(arguments)

    if options.job is None:
        print(
            "\n".join(
                f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    if options.job not in jobs:
        parser.error(
            f"there is no job {options.job!r}; run without arguments to list them"
        )
    job = jobs[options.job]
    settings = dict(options.set)
    defaults = {
        name: p.default
        for name, p in inspect.signature(job).parameters.items()
        if p.default is not p.empty
    }
    if options.input is None:
        print(
            inspect.getdoc(job),
            *(f"  {name}={value!r}" for name, value in defaults.items()),
            sep="\n",
        )
        return
    if unknown := settings.keys() - defaults.keys():
        parser.error(f"{options.job} has no parameter {', '.join(sorted(unknown))}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyray").setLevel(logging.INFO)
    spark = build_session()
    if "output_dir" in defaults:
        result = job(spark, options.input, **{"output_dir": options.output, **settings})
    else:
        result = job(spark, options.input, **settings)
        if options.output:
            result = OutputFolder(spark, options.output).write(options.job, result)
    result.show(options.rows, truncate=60)
