"""Column expressions for timestamps, numbers, JSON text and file names, based on Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, so callers can pass either, as with Spark's built-in functions."""
    return F.col(column) if isinstance(column, str) else column
