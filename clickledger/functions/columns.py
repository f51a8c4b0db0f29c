"""General-purpose helpers for composing column expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule."""
    first_rule, *other_rules = rules
    case_expr = reduce(
        lambda acc, rule: acc.when(*rule), other_rules, F.when(*first_rule)
    )
    return case_expr.otherwise(otherwise)


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a single-row generator so a ``select`` evaluates them only once.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it,
    so a line would be split again for each field tested. Spark can't push such a filter below a
    generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
