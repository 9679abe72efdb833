"""Readers that load JSON settings, roster and catalog files with the schemas of their corresponding tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.errors import MissingDataError
from stationflow.sources.filesystem import SharedPath

logger = logging.getLogger(__name__)

# Schema of a settings file. All fields are optional here; runs are validated during request planning.
_SETTINGS_SCHEMA = """
    host STRING,
    base_url STRING,
    stations ARRAY<STRING>,
    time STRUCT<from: STRING, to: STRING, granularity_minutes: INT>,
    report STRUCT<type: STRING, take: INT, page_size: INT>,
    retry STRUCT<max_attempts: INT, sleep_seconds: INT>
"""


def read_documents(
    spark: SparkSession, paths: Sequence[str], id_column: str, optional: bool = False
) -> DataFrame:
    """Read one row per file, with IDs assigned from 1 in input order. Skip missing files if ``optional`` is set."""
    documents = spark.range(0).selectExpr(f"id AS {id_column}", "'' AS body")
    for document_id, path in enumerate(paths, start=1):
        if SharedPath(spark, path).exists():
            # Reading an empty file returns no rows, so aggregate to guarantee one row per file.
            document = spark.read.text(str(path), wholetext=True).selectExpr(
                f"{document_id}L", "max(value)"
            )
            documents = documents.union(document)
        elif optional:
            logger.warning("Going on without %s, which does not exist", path)
        else:
            raise MissingDataError(f"The file {path} does not exist.")
    return documents


def read_runs(
    spark: SparkSession, settings_paths: Sequence[str], roster_id: int = 1
) -> DataFrame:
    """Read one download run per settings file, with the ``download_runs`` columns plus ``service_url``."""
    settings = read_documents(spark, settings_paths, "run_id").withColumn(
        "s", F.from_json("body", _SETTINGS_SCHEMA)
    )
    return settings.selectExpr(
        "run_id",
        f"{roster_id}L AS roster_id",
        "try_cast(s.stations AS ARRAY<BIGINT>) AS station_ids",
        "s.time.from AS time_from",
        "s.time.to AS time_to",
        "s.time.granularity_minutes",
        "s.report.type AS report_type",
        "s.report.take",
        "s.report.page_size",
        "s.retry.max_attempts",
        "s.retry.sleep_seconds",
        "IF(s.base_url LIKE '%://%', s.base_url, s.host || s.base_url) AS service_url",
    )
