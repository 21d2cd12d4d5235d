"""Helpers for evaluating named boolean conditions, treating null as false."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, concat_ws, lit, when


def is_true(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def any_true(conditions: Mapping[str, Column]) -> Column:
    return is_true(reduce(operator.or_, conditions.values()))


def none_true(conditions: Mapping[str, Column]) -> Column:
    """Return whether all conditions are false.

    Conditions must never be null: ``coalesce`` is omitted to allow predicate pushdown.
    """
    return ~reduce(operator.or_, conditions.values())


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the matching conditions as an array, in mapping order."""
    return array_compact(array(*_condition_labels(conditions)))


def matched_conditions_csv(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching conditions, or an empty string if none match."""
    return concat_ws(",", *_condition_labels(conditions))


def first_matched_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first matching condition, or null if none match."""
    return coalesce(*_condition_labels(conditions))


def _condition_labels(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in conditions.items()]
