"""Job discovery. A job is a public function in a job package taking ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockwright import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in [plans, streaming]
        for module_info in pkgutil.iter_modules(package.__path__)
        if not module_info.name.startswith("_")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job_function(function)
    }


def _is_job_function(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
