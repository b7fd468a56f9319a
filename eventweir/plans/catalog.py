"""Discover the available jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventweir import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in `plans` whose first parameters are `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs
