"""Registry of all queries by name, used by the CLI and for batch runs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from closebell.queries import (
    analytics,
    companies,
    dashboard,
    lookups,
    maintenance,
    prices,
    publishing,
    quality,
    studies,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        companies,
        prices,
        analytics,
        dashboard,
        lookups,
        publishing,
        quality,
        maintenance,
        studies,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
