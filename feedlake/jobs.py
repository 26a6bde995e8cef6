"""Discovery of built-in jobs: functions that take `spark` and `data_dir` and return a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "streaming",
    "monitoring",
    "insights",
    "ratings",
    "recommend",
    "evaluation",
    "learning",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions keyed by name, in `AREAS` order."""
    jobs = {}
    for area in AREAS:
        package = import_module(f"feedlake.{area}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith(("_", "read_")):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
