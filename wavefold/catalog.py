"""Query catalog: the public functions in ``plans`` and ``streaming.jobs`` that take ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wavefold import plans

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, grouped by module and in definition order."""
    module_names = [
        module.name
        for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: func
        for module_name in (*module_names, "wavefold.streaming.jobs")
        for name, func in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(func)
        and func.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }
