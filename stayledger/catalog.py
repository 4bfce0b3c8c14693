"""Registry of jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from stayledger import plans, streaming
from stayledger.streaming.base import StreamJob


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` whose first parameter is ``spark``, by name."""
    return {
        name: function
        for module in _iter_job_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def streams() -> dict[str, type[StreamJob]]:
    """Return the concrete streaming job classes that can ingest from a landing folder, by name."""
    return {
        job.name: job
        for module in _iter_job_modules()
        for job in vars(module).values()
        if inspect.isclass(job)
        and issubclass(job, StreamJob)
        and not inspect.isabstract(job)
    }
