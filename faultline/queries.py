"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultline.measurements import queries as measurements
from faultline.models import queries as models
from faultline.plans import queries as plans
from faultline.quality import queries as quality
from faultline.reliability import queries as reliability
from faultline.reports import queries as reports
from faultline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        reports,
        quality,
        reliability,
        measurements,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    and not name.startswith("_")
}
