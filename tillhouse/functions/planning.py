"""Expressions that control Catalyst optimization without changing results."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, even if a downstream filter references it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. Predicate pushdown stops at a generator, so this wraps ``value`` in a single-row ``explode``.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or in nested lambdas."""
    return transform(array(value), lambda x: body(x))[0]
