"""Registry of the queries and jobs that need only a Spark session and a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "models",
    "plans",
    "quality",
    "reports",
    "risk",
    "learning",
    "streaming",
    "inspection",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions whose first two parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries.update(
                {name: function for name, function in members if _is_query(function)}
            )
    return queries


def _is_query(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
