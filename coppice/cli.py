"""Command-line interface with one subcommand per job and options generated from the job's keyword arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from types import ModuleType

from coppice.catalog import JOB_MODULES, discover_jobs
from coppice.runtime import build_session
from coppice.tuning.config import ExperimentConfig

# Keyed by parameter annotation. Parameters of other types are only available through the Python API.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "str | None": {},
    "ExperimentConfig": {"type": ExperimentConfig.read, "metavar": "FILE"},
    "Sequence[ExperimentConfig]": {
        "type": ExperimentConfig.read,
        "metavar": "FILE",
        "nargs": "+",
    },
}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coppice", description="Train, tune and compare ensemble models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="new folder for the result, instead of showing it",
        )
        for param in inspect.signature(job).parameters.values():
            if param.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                flag = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=param.default,
                    **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)
