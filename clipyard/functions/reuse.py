"""Helpers that prevent expensive expressions from being re-evaluated on every reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def project_once(**columns: Column) -> Column:
    """Wrap named columns in a single-row generator so that a `select` evaluates them only once.

    Catalyst inlines a projected expression into every filter it pushes below the projection, which
    would parse a document once per predicate. The generator blocks that predicate pushdown.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if branches or lambdas reference it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
