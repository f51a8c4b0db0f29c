"""Registry of jobs that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "audits", "analysis", "models", "streaming")


def _is_job(name: str, member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def get_module_jobs(module_name: str) -> dict[str, Job]:
    """Return a module's public functions whose first parameters are ``spark`` and ``data_dir``."""
    members = vars(import_module(module_name)).items()
    return {name: job for name, job in members if _is_job(name, job, module_name)}


@cache
def jobs() -> dict[str, Job]:
    """Discover all jobs in ``JOB_PACKAGES`` and return them by name."""
    registry = {}
    for package in (import_module(f"{__package__}.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            registry.update(get_module_jobs(module.name))
    return registry
