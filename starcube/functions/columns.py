"""Helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, isnotnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    return reduce(operator.and_, (isnotnull(name) for name in column_names))


def sum_columns(column_names: Iterable[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, (col(name) for name in column_names))


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs, giving null if no condition matches."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, using JSON to avoid one Spark call per item."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
