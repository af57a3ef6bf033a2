"""Let-binding for reusing an expensive subexpression within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once and only if this expression is evaluated."""
    return transform(array(value), lambda bound: body(bound))[0]
