"""Registry of the named queries that run on a data folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sirenlog.analytics import queries as analytics
from sirenlog.loads import queries as loads
from sirenlog.models import queries as models
from sirenlog.plans import queries as plans
from sirenlog.quality import queries as quality
from sirenlog.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, loads, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
