"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook import jobs, learning, streaming

Job = Callable[..., DataFrame]

_JOB_PARAMETERS = ["spark", "sources", "target", "settings"]


def discover_jobs() -> dict[str, Job]:
    """Discover jobs by their signature, so new jobs need no registration."""
    jobs_by_name = {}
    for package in (jobs, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters)[:4] == _JOB_PARAMETERS:
                    jobs_by_name[name] = function
    return jobs_by_name
