"""Helpers for combining any number of boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, isnotnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_present(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none is true."""
    return coalesce(
        *[when(condition, label) for label, condition in cases.items()], lit(default)
    )


def concat_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in cases.items()]
    )
