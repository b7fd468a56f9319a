"""Let-binding for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how many times `body` references it.

    Spark's common subexpression elimination does not apply inside conditionals or lambdas.
    """
    return transform(array(value), body)[0]
