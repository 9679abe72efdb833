"""Per-sensor forecasts: the next day's value, and the probability of exceeding a limit a few hours ahead.

Pollution follows a daily cycle and reverts to the sensor's long-term mean. Both models therefore work on the log scale,
remove the daily cycle, and use the reading's deviation from its recent and long-term levels as features. Features depend
only on the saved model, the calendar, and current or earlier readings, so there is no look-ahead leakage.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.models import linear
from stationflow.schema import SENSOR_KEY
from stationflow.sources.scratch import materialize
from stationflow.sources.table_folder import TableFolder
from stationflow.toolkit.hours import build_sliced_window
from stationflow.toolkit.skew import with_join_hint

_RECENT_HOURS = [3, 24]
# With this many readings, an hour of the day's deviation from the sensor's mean level is shrunk by half.
_SHRINKAGE_PSEUDOCOUNT = 5
_CHANGE_FEATURES = [
    *[f"to_last_{hours}h" for hours in _RECENT_HOURS],
    "to_usual",
    "cycle_change",
    "weekend_change",
]


def _compute_baselines(readings: DataFrame) -> DataFrame:
    """Return each sensor's mean log ``level`` and ``cycle``, a map from hour of day to deviation from that level."""
    per_hour = readings.groupBy(
        *SENSOR_KEY, F.hour("measured_at").alias("hour_of_day")
    ).agg(F.avg(F.log1p("value")).alias("mean"), F.count("*").alias("n"))
    deviation = f"(mean - level) * n / (n + {_SHRINKAGE_PSEUDOCOUNT})"
    return materialize(
        per_hour.withColumn(
            "level", F.avg("mean").over(Window.partitionBy(*SENSOR_KEY))
        )
        .groupBy(*SENSOR_KEY, "level")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(hour_of_day, {deviation}))) AS cycle"
            )
        )
    )


def _with_features(
    readings: DataFrame, baselines: DataFrame, lead_hours: int
) -> DataFrame:
    """Add the features, the target time ``lead_hours`` ahead, and the reading at that time if available."""
    deseasonalized = readings.join(
        with_join_hint(baselines), SENSOR_KEY, "left"
    ).selectExpr(
        *SENSOR_KEY,
        "measured_at",
        "hour",
        "value",
        "level",
        f"measured_at + INTERVAL {lead_hours} HOURS AS later_at",
        "log1p(value) - coalesce(cycle[pmod(hour, 24)], 0) AS steady",
        f"coalesce(cycle[pmod(hour + {lead_hours}, 24)] - cycle[pmod(hour, 24)], 0) AS cycle_change",
    )
    deseasonalized, window = build_sliced_window(
        deseasonalized, SENSOR_KEY, back=max(_RECENT_HOURS) - 1, ahead=lead_hours
    )
    window_columns = {
        f"to_last_{hours}h": F.avg("steady").over(window.rangeBetween(1 - hours, 0))
        - F.col("steady")
        for hours in _RECENT_HOURS
    }
    window_columns["later_value"] = F.max("value").over(
        window.rangeBetween(lead_hours, lead_hours)
    )
    return (
        deseasonalized.withColumns(window_columns)
        .filter("own")
        .selectExpr(
            "*",
            "log1p(value) AS log_value",
            f"coalesce(level - steady, to_last_{max(_RECENT_HOURS)}h) AS to_usual",
            "double(weekday(date(later_at)) >= 5) - double(weekday(date(measured_at)) >= 5) AS weekend_change",
        )
    )


def _build_training_set(
    readings: DataFrame, until: datetime, lead_hours: int
) -> tuple[DataFrame, DataFrame]:
    history = readings.filter(F.col("measured_at") < wall_time.literal(until))
    baselines = _compute_baselines(history)
    return baselines, _with_features(history, baselines, lead_hours).filter(
        "later_value IS NOT NULL"
    )


def _score_readings(
    readings: DataFrame, model: TableFolder, since: datetime
) -> DataFrame:
    recent = readings.filter(
        F.col("measured_at")
        > wall_time.literal(since - timedelta(hours=max(_RECENT_HOURS)))
    )
    features = _with_features(
        recent, model.read("usual_levels"), model.notes["lead_hours"]
    )
    return features.filter(F.col("measured_at") >= wall_time.literal(since)).withColumn(
        "score", linear.linear_score(model.read("weights"))
    )


def train_forecast(
    readings: DataFrame, until: datetime, model: TableFolder, lead_hours: int = 24
) -> None:
    """Fit and save a model of the change over ``lead_hours``, using non-negative hourly readings before ``until``."""
    baselines, examples = _build_training_set(readings, until, lead_hours)
    weights = linear.fit_regression(
        examples, _CHANGE_FEATURES, F.expr("log1p(later_value) - log_value")
    )
    model.commit(
        {"usual_levels": baselines, "weights": weights}, {"lead_hours": lead_hours}
    )


def forecast(readings: DataFrame, model: TableFolder, since: datetime) -> DataFrame:
    """Return a ``forecast`` for each time from ``since`` onwards that has a reading one lead time earlier.

    ``baseline`` is that earlier reading. ``actual`` is the reading at the forecast time, or null if unavailable.
    """
    scored = _score_readings(
        readings, model, since - timedelta(hours=model.notes["lead_hours"])
    )
    return scored.selectExpr(
        *SENSOR_KEY,
        "later_at AS measured_at",
        "later_value AS actual",
        "value AS baseline",
        "greatest(expm1(log_value + score), 0) AS forecast",
    )


def train_exceedance_classifier(
    readings: DataFrame,
    until: datetime,
    model: TableFolder,
    lead_hours: int = 6,
    limit: float = 35,
) -> None:
    """Fit and save a classifier for future values above ``limit``, using non-negative hourly readings before ``until``."""
    baselines, examples = _build_training_set(readings, until, lead_hours)
    weights = linear.fit_logistic(
        examples, ["log_value", *_CHANGE_FEATURES], F.col("later_value") > limit
    )
    model.commit(
        {"usual_levels": baselines, "weights": weights},
        {"lead_hours": lead_hours, "limit": limit},
    )


def predict_exceedance(
    readings: DataFrame, model: TableFolder, since: datetime
) -> DataFrame:
    """Return the ``probability`` of exceeding the limit one lead time after each reading from ``since`` onwards.

    ``exceeded`` is the observed outcome, or null if there is no reading for that time.
    """
    return _score_readings(readings, model, since).select(
        *SENSOR_KEY,
        "measured_at",
        "value",
        (F.col("later_value") > model.notes["limit"]).alias("exceeded"),
        F.expr("1 / (1 + exp(-score)) AS probability"),
    )
