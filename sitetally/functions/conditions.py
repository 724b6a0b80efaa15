"""Declarative filter conditions, so that reports can be defined in configuration."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

_OPERATORS: dict[str, Callable[[Column, Any], Column]] = {
    "eq": operator.eq,
    "ne": operator.ne,
    "gt": operator.gt,
    "ge": operator.ge,
    "lt": operator.lt,
    "le": operator.le,
    "in": lambda column, values: column.isin(list(values)),
    "contains": lambda column, substring: column.contains(substring),
    "matches": lambda column, pattern: column.rlike(pattern),
}


@dataclass(frozen=True)
class Condition:
    """A comparison of a column with a value, such as `Condition("medium", "eq", "organic")`."""

    field: str
    op: str
    value: Any

    def __post_init__(self) -> None:
        if self.op not in _OPERATORS:
            raise ValueError(
                f"unknown operator {self.op!r}; choose from {', '.join(_OPERATORS)}"
            )


def all_conditions_met(conditions: Iterable[Condition]) -> Column:
    """Combine the conditions with AND into one predicate. A null field never satisfies a condition."""
    predicates = (
        _OPERATORS[condition.op](col(condition.field), condition.value)
        for condition in conditions
    )
    return reduce(operator.and_, predicates, lit(True))
