"""Job discovery. A job is a public function whose first parameters are `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cabinreel import models, plans, streaming

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _is_job(member, module_info.name):
                    jobs[name] = member
    return jobs


def writes_tables(job: Job) -> bool:
    """Return whether a job takes an `output_dir` to write its own tables to."""
    return "output_dir" in inspect.signature(job).parameters


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
