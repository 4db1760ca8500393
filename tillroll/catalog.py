"""Registry of built-in queries by name, with lookup of their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillroll.explore import (
    aggregates,
    composition,
    filters,
    joins,
    ordering,
    scalars,
    storage,
)
from tillroll.pizza import queries as pizza
from tillroll.plans import queries as plans
from tillroll.ratings import queries as ratings
from tillroll.restaurant import queries as restaurant
from tillroll.sources import queries as sources
from tillroll.streaming import queries as streaming
from tillroll.subscriptions import queries as subscriptions

Query = Callable[[SparkSession, str], DataFrame]

_BUSINESS_MODULES = (
    restaurant,
    pizza,
    ratings,
    subscriptions,
    streaming,
    plans,
    sources,
)
_EXPLORE_MODULES = (storage, filters, joins, aggregates, ordering, composition, scalars)

QUERIES: dict[str, Query] = {
    name: value
    for module in (*_BUSINESS_MODULES, *_EXPLORE_MODULES)
    for name, value in vars(module).items()
    if inspect.isfunction(value)
    and value.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over the input tables, or None if the query has no exact SQL equivalent.

    The SQL is read from `sql/<name>.sql` in the query's package and favours readability over performance.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
