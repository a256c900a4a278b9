"""Scalar helper functions that build Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL expression string. The result can be used in
``selectExpr``, ``where``, ``spark.sql`` and higher-order function lambdas, and always runs in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in ``groupBy``, ``agg`` and ``orderBy``."""
    return [expr(expression) for expression in expressions]
