"""Parse numbers from report cells and format them for display."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions import ColumnOrName, as_column

# Tolerance for threshold comparisons, so that results do not depend on floating-point summation order.
TOLERANCE = 1e-9

# Placeholders that the report service uses for a missing reading.
MISSING_VALUE_MARKERS = ["", "-", "----", "N/A", "NaN"]

# A plain cast would also accept "3d", "0x1p3" and "inf".
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

_INFINITY = float("inf")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN, which Spark sorts above them. Uses a range to allow Parquet pushdown."""
    value = as_column(value)
    return (value > -_INFINITY) & (value < _INFINITY)


def parse_decimal(cell: ColumnOrName) -> Column:
    """Parse a cell as a finite decimal number, or return null. Allows a sign, exponent and surrounding whitespace."""
    number = F.nullif(F.regexp_extract(cell, _DECIMAL_PATTERN, 1), F.lit("")).cast(
        "double"
    )
    return F.nullif(F.nullif(number, F.lit(_INFINITY)), F.lit(-_INFINITY))


def is_missing_marker(cell: ColumnOrName) -> Column:
    """Check whether a cell is null or a missing-value marker, as opposed to a malformed value."""
    cell = as_column(cell)
    return cell.isNull() | cell.isin(MISSING_VALUE_MARKERS)


def two_decimals(value: ColumnOrName) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even: 2.675 gives 2.67.

    Spark's formatters preserve only the first 17 digits of a large double. This is a Python UDF, so use it only on
    aggregated results.
    """

    def format_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if number is None else f"{number:.2f}"
                for number in values.to_pylist()
            ],
            pa.string(),
        )

    return F.arrow_udf(format_batch, "STRING")(value)
