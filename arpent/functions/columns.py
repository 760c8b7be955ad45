"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def exprs(*expressions: Column | str) -> list[Column]:
    """Parse SQL expressions, so that ``agg`` can be written like ``selectExpr``."""
    return [
        F.expr(expression) if isinstance(expression, str) else expression
        for expression in expressions
    ]
