"""The list of all jobs, for the command line and the tests."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Sequence
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from coppice import plans
from coppice.plans.data import encoding, inspection, sampling
from coppice.plans.scoring import logs, stored_models
from coppice.plans.search import experiments, grids, refit, spaces
from coppice.plans.training import (
    classifiers,
    neighbors,
    production,
    regression,
    stacking,
    validation,
)
from coppice.plans.trials import hyperparameters, overfit, selection, storage
from coppice.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(inspection, encoding, sampling),
    *(classifiers, neighbors, stacking, regression, validation, production),
    *(stored_models, logs),
    *(spaces, grids, experiments, refit),
    *(selection, overfit, hyperparameters, storage),
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """The public functions of the job modules that take a session and a data folder, by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def load_equivalent_sql(job: Job) -> str | None:
    """The DuckDB statement of a job's result, from the ``.sql`` file of its name beside it, if there is one.

    ``${name}`` in such a file stands for another one, in the same folder or among the shared ones in ``plans``.
    """
    folders = resources.files(job.__module__), resources.files(plans)

    def read(name: str) -> str | None:
        for folder in folders:
            if (file := folder / f"{name}.sql").is_file():
                return re.sub(
                    r"\$\{(\w+)\}",
                    lambda part: read(part[1]),
                    file.read_text(encoding="utf-8"),
                )
        return None

    return read(job.__name__)
