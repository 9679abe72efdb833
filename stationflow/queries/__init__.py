"""Predefined queries. Each takes a session and ``data_dir``, the folder of network tables, and returns a DataFrame.

A query only selects its input tables and calls an operator or job. Queries that write output use a new path in the
session's checkpoint folder and never modify ``data_dir``.

If a result can be expressed in SQL, the query has a ``.sql`` file of the same name in its package. That file is an
independent, single-node reference implementation in DuckDB's dialect, which the tests compare the query against; see
:mod:`stationflow.queries.definitions`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationflow.sources.scratch import new_scratch_path
from stationflow.sources.table_folder import TableFolder
from stationflow.sources.tables import Tables

# Fixed so that query results do not depend on when they are run.
LOAD_TIME = datetime(2024, 4, 2, 6, 0)
# Models are trained on measurements before this time and evaluated on the rest.
HOLDOUT_START = datetime(2024, 3, 1)
# Spark config key for a persistent folder that stores a query's job output, such as a trained model.
OUTPUT_FOLDER_CONF = "spark.stationflow.keepFolder"


def read_facts_and_monitors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``measurements`` and ``monitors`` tables, the inputs to every analysis by monitor label."""
    tables = Tables(spark, data_dir)
    return tables["measurements"], tables["monitors"]


def create_output_folder(spark: SparkSession, label: str) -> TableFolder:
    """Return the output folder for a query's job: under :data:`OUTPUT_FOLDER_CONF` if set, otherwise a scratch path."""
    output_root = spark.conf.get(OUTPUT_FOLDER_CONF, None)
    return TableFolder(
        spark,
        f"{output_root}/{label}" if output_root else new_scratch_path(spark, label),
    )
