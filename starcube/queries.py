"""Query registry: public functions whose only required arguments are a session and an input.

A query with a `source` parameter reads only the star schema, from a folder of tables or a warehouse.
A query with a `folder` parameter also reads deliveries, so it requires a folder of tables.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starcube.cleaning import queries as cleaning
from starcube.cleaning import steps as cleaning_steps
from starcube.loading import queries as loading
from starcube.loading import steps as loading_steps
from starcube.models import demand, price_forecast, price_index, type_classifier
from starcube.quality import facts, integrity, repair, skew
from starcube.reporting import (
    explore,
    export,
    mix,
    prices,
    report,
    revenue,
    standard,
    summaries,
    trends,
    views,
)
from starcube.workflows import answers, delivery

Query = Callable[..., DataFrame]

_MODULES = (
    *(cleaning, cleaning_steps, loading, loading_steps, delivery, answers),
    *(
        standard,
        report,
        explore,
        trends,
        prices,
        revenue,
        mix,
        summaries,
        export,
        views,
    ),
    *(
        integrity,
        facts,
        skew,
        repair,
        demand,
        price_index,
        price_forecast,
        type_classifier,
    ),
)


def get_input_param(query: Query) -> str:
    """Return the name of the query's input parameter, either "source" or "folder"."""
    return list(inspect.signature(query).parameters)[1]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    def is_query(name: str, function: Query) -> bool:
        signature = inspect.signature(function)
        required = [
            p.name for p in signature.parameters.values() if p.default is p.empty
        ]
        return (
            function.__module__ == module.__name__
            and not name.startswith("_")
            and required in (["spark", "source"], ["spark", "folder"])
            and signature.return_annotation is DataFrame
        )

    return {
        n: f
        for n, f in vars(module).items()
        if inspect.isfunction(f) and is_query(n, f)
    }


QUERIES = {
    name: query
    for module in _MODULES
    for name, query in _discover_queries(module).items()
}
