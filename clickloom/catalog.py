"""Catalog of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.audience import queries as audience
from clickloom.ingest import queries as ingest
from clickloom.journeys import queries as journeys
from clickloom.models import queries as models
from clickloom.monitoring import queries as monitoring
from clickloom.plans import queries as plans
from clickloom.products import queries as products
from clickloom.reports import queries as reports
from clickloom.sketches import queries as sketches
from clickloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            plans,
            reports,
            audience,
            journeys,
            products,
            monitoring,
            sketches,
            models,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
