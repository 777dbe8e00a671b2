"""Job discovery. A job is any public function with the signature ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

# Subpackages that operate on the monitoring tables.
_JOB_PACKAGES = ("sources", "plans", "ml", "streaming")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the monitoring jobs and return them by name. New jobs need no registration."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if function.__module__ == module.__name__ and parameters[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"limnostar.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def get_job_options(job: Callable[..., DataFrame]) -> dict[str, str | int | None]:
    """Return a job's parameter defaults by name, limited to str, int, bool and None values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default for p in parameters if isinstance(p.default, str | int | None)
    }
