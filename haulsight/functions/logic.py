"""Helpers for boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return all_of(F.isnotnull(name) for name in columns)


def null_as_false(condition: Column) -> Column:
    """Treat a null `condition` as false, so that it can be negated in a filter without dropping rows."""
    return condition.eqNullSafe(True)
