"""Parse raw station reports into long-format readings.

A report is one JSON document of wide rows, each with a ``datetime`` and one cell per monitor code, with footer rows
mixed in. Every step up to :func:`clean_values` is shuffle-free and passes other input columns through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import file_names, json_text, numbers, wall_time
from stationflow.schema import (
    AVERAGE_REPORT_TYPE,
    FACT_KEY,
    HOURLY_GRANULARITY,
    READING_KEY,
)
from stationflow.toolkit.skew import repartition_by_row_count

# JSON keys under which the service may nest its rows, in lookup order.
ENVELOPE_KEYS = ["data", "Data", "records", "Records"]
TIME_KEY = "datetime"
MONITOR_PREFIX = "S_"

# Deduplication order: keep the reading from the file whose name sorts last, then from the last row in that file.
FILE_ORDER = ["file_name", "row_pos"]
# Columns that a reading overwrites when it is upserted into the fact table.
FACT_PAYLOAD = ["value", "granularity_minutes"]


def is_monitor_key(key: Column) -> Column:
    """Return whether a key of a wide row is a monitor code."""
    return key.startswith(MONITOR_PREFIX)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so that later filters do not recompute them."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def identify_report_files(files: DataFrame) -> DataFrame:
    """Keep the ``.json`` files and add the ``station_id`` parsed from the file name, or null if there is none."""
    report_files = files.filter(file_names.is_report_file("file_name"))
    return report_files.withColumn("station_id", file_names.station_id_of("file_name"))


def _extract_rows_json(body_col: str) -> Column:
    """Extract a report's rows as JSON text: ``[]`` for an object with no rows, null for a malformed document."""

    def unwrap_envelope(envelope: Column) -> Column:
        arrays = [
            F.when(json_text.is_array(envelope[key]), envelope[key])
            for key in ENVELOPE_KEYS
        ]
        return F.when(envelope.isNotNull(), F.coalesce(*arrays, F.lit("[]")))

    return F.coalesce(
        json_text.parse_array_document(body_col),
        json_text.evaluate_once(
            json_text.parse_object_document(body_col), unwrap_envelope
        ),
    )


def decode_reports(files: DataFrame) -> DataFrame:
    """Parse each ``(file_name, body)`` once, returning one row per ``.json`` file.

    Valid files have ``rows`` as an array of maps. Invalid files have a ``defect`` (``bad_name``, ``bad_json``, or
    ``bad_row`` if an element is not an object). ``body`` is retained only for invalid files.
    """
    has_station_id = F.col("station_id").isNotNull()
    unwrapped = with_columns_no_pushdown(
        identify_report_files(files),
        rows_text=F.when(has_station_id, _extract_rows_json("body")),
    )
    decoded = with_columns_no_pushdown(
        unwrapped, rows=json_text.parse_object_array("rows_text")
    )
    defect = (
        F.when(~has_station_id, "bad_name")
        .when(F.isnull("rows_text"), "bad_json")
        .when(F.isnull("rows"), "bad_row")
    )
    return decoded.withColumns(
        {"defect": defect, "body": F.expr("IF(rows IS NULL, body, NULL)")}
    ).drop("rows_text")


def wide_rows(decoded: DataFrame) -> DataFrame:
    """Explode each valid report into one row per element, with a zero-based ``row_pos``, ``cells`` and ``time_text``."""
    rows = decoded.selectExpr("*", "posexplode(rows) AS (row_pos, cells)").drop(
        "rows", "body", "defect"
    )
    return rows.withColumn("time_text", F.col("cells")[TIME_KEY])


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Drop footers and any other rows whose timestamp does not match the format DD-MM-YYYY HH:MM."""
    return rows.filter(wall_time.matches_report_time_format("time_text"))


def normalize_timestamps(rows: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``measured_at``, rolling hour 24 over to the next day. Drop rows with invalid times."""
    parsed = with_columns_no_pushdown(
        rows, measured_at=wall_time.parse_report_time("time_text")
    )
    return parsed.filter("measured_at IS NOT NULL").drop("time_text")


def unpivot(rows: DataFrame) -> DataFrame:
    """Unpivot each wide row to one row per ``monitor_code``, with the raw ``cell``. Missing keys produce no row."""
    cells = rows.selectExpr("*", "explode(cells) AS (monitor_code, cell)").drop("cells")
    return cells.filter(is_monitor_key(F.col("monitor_code")))


def clean_values(cells: DataFrame) -> DataFrame:
    """Add ``value``: the cell parsed as a finite number, or null. Rows with blank or unparseable cells are kept."""
    return cells.withColumn("value", numbers.parse_decimal("cell"))


def extract_readings(decoded: DataFrame) -> DataFrame:
    """Extract all readings from decoded reports, including duplicates."""
    return (
        decoded.transform(wide_rows)
        .transform(normalize_timestamps)
        .transform(unpivot)
        .transform(clean_values)
    )


def parse_readings(files: DataFrame) -> DataFrame:
    """Parse all readings from raw reports. Invalid files are skipped without affecting the others."""
    return extract_readings(decode_reports(files))


def with_report_metadata(
    df: DataFrame,
    report_type: str = AVERAGE_REPORT_TYPE,
    granularity_minutes: int = HOURLY_GRANULARITY,
) -> DataFrame:
    """Add the requested report type and granularity to reports or readings, since the report body omits them."""
    if report_type is None:
        raise ValueError("report_type is part of the fact key and cannot be None")
    return df.withColumns(
        {
            "report_type": F.lit(report_type),
            "granularity_minutes": F.lit(granularity_minutes).cast("int"),
        }
    )


def deduplicate_readings(
    readings: DataFrame,
    key: Sequence[str] = READING_KEY,
    order: Sequence[str] = FILE_ORDER,
    payload: Sequence[str] = ("value",),
    n_rows: int = 0,
) -> DataFrame:
    """Return the ``order`` and ``payload`` columns of the last row per key, even if its value is null.

    ``n_rows`` is an estimated row count. If it is large, the input is repartitioned first and sorted once, in tasks of
    bounded size. Otherwise each task sorts all its rows to deduplicate before the shuffle, which suits inputs with few
    rows or few keys.
    """
    grouped = repartition_by_row_count(readings, key, n_rows).groupBy(*key)
    return grouped.agg(F.max(F.struct(*order, *payload)).alias("latest")).select(
        *key, "latest.*"
    )


def deduplicate_facts(
    readings: DataFrame, order: Sequence[str] = FILE_ORDER, n_rows: int = 0
) -> DataFrame:
    """Deduplicate readings that have report metadata on the fact key.

    Granularity is not part of the key, so a daily reading can replace an hourly one.
    """
    # A literal report_type would be constant-folded in the partition key but not the grouping key, adding a shuffle.
    with_opaque_type = with_columns_no_pushdown(
        readings.withColumnRenamed("report_type", "asked"), report_type=F.col("asked")
    )
    return deduplicate_readings(with_opaque_type, FACT_KEY, order, FACT_PAYLOAD, n_rows)
