"""Row-level expression builders.

The helpers take and return Spark SQL strings. Strings can be nested in the lambdas of higher-order
functions, and a whole projection needs only one JVM call, however many ensemble members it uses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods such as ``agg`` that do not accept strings."""
    return [F.expr(expression) for expression in expressions]


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated once, not once per lambda call."""
    return f"transform(array({value}), {name} -> {body})[0]"
