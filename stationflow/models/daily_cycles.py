"""Daily sensor profiles (such as two rush-hour peaks or one evening peak), with clustering and similarity search."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import numbers
from stationflow.schema import SENSOR_KEY
from stationflow.sources.scratch import materialize
from stationflow.sources.table_folder import TableFolder
from stationflow.toolkit.kmeans import k_means
from stationflow.toolkit.neighbours import nearest_neighbours


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each sensor's 24 hour-of-day means divided by their average, skipping incomplete or all-zero profiles."""
    hourly_mean_exprs = ", ".join(
        f"avg(IF(hour_of_day = {hour}, value, NULL))" for hour in range(24)
    )
    return (
        readings.withColumn("hour_of_day", F.hour("measured_at"))
        .groupBy(*SENSOR_KEY)
        .agg(F.expr(f"array({hourly_mean_exprs}) AS means"))
        .selectExpr(
            "*", "aggregate(means, 0D, (sum, mean) -> sum + mean) / 24 AS average"
        )
        .filter(numbers.is_finite("average") & (F.col("average") != 0))
        .selectExpr(*SENSOR_KEY, "transform(means, mean -> mean / average) AS profile")
    )


def cluster_site_types(
    readings: DataFrame, model: TableFolder, n_types: int = 4
) -> DataFrame:
    """Cluster the daily profiles, save the ``centres``, and return each sensor's ``cluster_no`` and ``distance``."""
    clustering = k_means(
        materialize(build_daily_profiles(readings)), SENSOR_KEY, "profile", n_types
    )
    centres = {
        "cluster_no": pa.array(range(len(clustering.centres)), pa.int32()),
        "centre": pa.array(clustering.centres.tolist(), pa.list_(pa.float64())),
    }
    model.commit(
        {"centres": model.spark.createDataFrame(pa.table(centres)).coalesce(1)}
    )
    return clustering.rows.drop("profile")


def similar_sensors(readings: DataFrame, count: int = 5) -> DataFrame:
    """Find each sensor's approximate nearest neighbours by profile at other stations. Distances are exact."""
    vectors = build_daily_profiles(readings).selectExpr(
        "station_id AS owner", "monitor_code AS name", "profile AS vector"
    )
    return nearest_neighbours(vectors, count).toDF(
        *SENSOR_KEY, "place", "other_station_id", "other_code", "distance"
    )
