"""Predicates and label expressions with well-defined null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def equals_if_given(**values: object) -> Column:
    """Check that each named column equals its value, ignoring values that are None."""
    condition = F.lit(True)
    for name, value in values.items():
        if value is not None:
            condition &= F.col(name) == value
    return condition


def _case(branches: Iterable[tuple[object, Column]]) -> Column:
    (label, condition), *rest = branches
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr


def first_matching_label(
    cases: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Return the label of the first true condition. Null conditions do not match."""
    return _case(cases.items()).otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    return F.array_compact(
        F.array(*[F.when(cond, label) for label, cond in cases.items()])
    )


def map_code_to_label(code_col: str, labels: Mapping[object, str]) -> Column:
    """Map a code column to its label, returning null for unmapped codes."""
    return _case((label, F.col(code_col) == code) for code, label in labels.items())
