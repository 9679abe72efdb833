"""Helpers for building small test tables."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow.schema import SCHEMAS, Network

START = datetime(2024, 1, 1)
STORED_AT = datetime(2023, 6, 1)


def at_hour(hours: float, start: datetime = START) -> datetime:
    return start + timedelta(hours=hours)


def _to_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a table name, and omitted fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every network table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_fact_rows(readings: Iterable[Sequence]) -> list[tuple]:
    """Build fact rows with IDs starting at 1 from ``(station_id, code, time, value[, report_type, granularity])``."""
    return [
        (n, *row[:4], *(row[4:] or ("Average", 60)), STORED_AT)
        for n, row in enumerate(readings, start=1)
    ]


def make_hourly_readings(
    station_id: int, code: str, values: Iterable[float | None], start: datetime = START
) -> list[tuple]:
    """Build one reading per hour, in the format expected by :func:`make_fact_rows`."""
    return [
        (station_id, code, at_hour(hour, start), value)
        for hour, value in enumerate(values)
    ]


def monitors(labels: Mapping[str, str | None]) -> list[tuple]:
    return [
        (n, code, label, "unit")
        for n, (code, label) in enumerate(labels.items(), start=1)
    ]


def network(
    spark: SparkSession,
    readings: Iterable[Sequence],
    station_names: Mapping,
    labels: Mapping,
) -> Network:
    return Network(
        make_df(spark, "measurements", make_fact_rows(readings)),
        make_df(
            spark,
            "stations",
            [
                (station_id, name, STORED_AT)
                for station_id, name in station_names.items()
            ],
        ),
        make_df(spark, "monitors", monitors(labels)),
    )


def report_files(spark: SparkSession, bodies: Mapping[str, object]) -> DataFrame:
    """Build a ``report_files`` DataFrame with arrival times in input order. Non-string bodies are encoded as JSON."""
    texts = {
        name: body if isinstance(body, str) else json.dumps(body)
        for name, body in bodies.items()
    }
    return make_df(
        spark,
        "report_files",
        [(name, text, at_hour(n)) for n, (name, text) in enumerate(texts.items())],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
