"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.changes import queries as changes
from tillhouse.learning import queries as learning
from tillhouse.loads import queries as loads
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        loads,
        models,
        quality,
        changes,
        streaming,
        analytics,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
