"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from feedlens import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name.

    A job is a public function that takes a session and an input directory and returns a DataFrame.
    """
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            registry.update(
                {
                    name: job
                    for name, job in members.items()
                    if _is_job(job, module.name)
                }
            )
    return registry


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    signature = inspect.signature(member)
    return (
        not member.__name__.startswith("_")
        and list(signature.parameters)[:2]
        in (["spark", "data_dir"], ["spark", "landing_dir"])
        and signature.return_annotation is DataFrame
    )
