"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from pitchlake import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all warehouse jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(get_module_jobs(importlib.import_module(module_info.name)))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member, module.__name__)
    }


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
