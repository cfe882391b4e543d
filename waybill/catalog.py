"""Query discovery. A query is a function that takes a SparkSession and a table source."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waybill.learning import queries as learning
from waybill.model import queries as model
from waybill.model.marketplace import Source
from waybill.plans import queries as plans
from waybill.quality import queries as quality
from waybill.reports import queries as reports
from waybill.sources import queries as sources

Query = Callable[[SparkSession, Source], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (sources, model, quality, plans, reports, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
