"""Registry of jobs, keyed by name.

A job is a public function in ``plans``, ``streaming`` or ``models`` that takes ``spark`` and
``data_dir`` (the input table directory) and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from roadspan import models, plans, streaming


def _discover_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in (streaming, plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_local_public = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_local_public and list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    yield name, func


JOBS = dict(_discover_jobs())
