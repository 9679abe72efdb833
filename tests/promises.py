"""Brute-force checks for queries whose results cannot be expressed in SQL. Each check is named after its query."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from duckdb import DuckDBPyConnection

from stationflow.queries.definitions import build_sql
from stationflow.schema import SENSOR_KEY, SERIES_KEY
from tests.comparing import assert_same_rows

_HOLDOUT_START_SQL = "TIMESTAMP '2024-03-01'"


def _create_temp_tables(
    database: DuckDBPyConnection, result: pa.Table, *definition_names: str
) -> None:
    database.register("result", result)
    for name in definition_names:
        database.execute(f"CREATE TEMP TABLE {name} AS {build_sql(name)}")


def _assert_queries_match(
    database: DuckDBPyConnection, actual_sql: str, expected_sql: str
) -> None:
    assert_same_rows(
        database.sql(actual_sql).to_arrow_table(),
        database.sql(expected_sql).to_arrow_table(),
    )


def _assert_no_rows(database: DuckDBPyConnection, violations_sql: str) -> None:
    assert database.sql(violations_sql).limit(3).fetchall() == []


def _assert_matches_ignoring_new_ids(result, database, definition_name: str) -> None:
    _create_temp_tables(database, result)
    _assert_no_rows(
        database, "SELECT id FROM result GROUP BY id HAVING count(*) > 1 OR id IS NULL"
    )
    masked_sql = "SELECT * REPLACE (CASE WHEN id <= (SELECT max(id) FROM measurements) THEN id END AS id) FROM result"
    _assert_queries_match(database, masked_sql, build_sql(definition_name))


def load_reports(result, database):
    _assert_matches_ignoring_new_ids(result, database, "merged_measurements")


def incremental_load(result, database):
    _assert_matches_ignoring_new_ids(result, database, "reported_facts")


def download_and_watch(result, database):
    _assert_matches_ignoring_new_ids(result, database, "watched_facts")


def upsert_monitors(result, database):
    _create_temp_tables(database, result)
    _assert_queries_match(
        database,
        "SELECT * EXCLUDE (monitor_id) FROM result",
        build_sql("merged_monitors"),
    )
    _assert_no_rows(
        database,
        "SELECT monitor_id FROM result GROUP BY ALL HAVING count(*) > 1 OR monitor_id IS NULL",
    )
    _assert_no_rows(
        database,
        "FROM result WHERE coalesce(monitor_id != previous_id, monitor_id <= (SELECT max(monitor_id) FROM monitors))",
    )


def backfill_runs(result, database):
    _create_temp_tables(database, result)
    _assert_queries_match(
        database,
        "SELECT roster_id, station_ids, time_from, time_to FROM result",
        build_sql("backfill_settings"),
    )
    _assert_no_rows(
        database, "FROM result QUALIFY count(run_id) OVER (PARTITION BY run_id) != 1"
    )
    _assert_no_rows(
        database, "FROM result WHERE run_id <= (SELECT max(run_id) FROM download_runs)"
    )


def series_sample(result, database):
    _create_temp_tables(database, result, "series_points")
    _assert_no_rows(
        database,
        "FROM result ANTI JOIN series_points USING (id, station_name, monitor_name, measured_at, value)",
    )
    _assert_no_rows(
        database,
        "FROM result QUALIFY draw_no != rank() OVER (PARTITION BY station_name, monitor_name ORDER BY id)",
    )
    _assert_queries_match(
        database,
        "SELECT station_name, monitor_name, series_n, count(DISTINCT id) AS drawn FROM result GROUP BY ALL",
        "SELECT station_name, monitor_name, count(*) AS series_n, least(count(*), 200) AS drawn "
        "FROM series_points GROUP BY ALL",
    )


def _assert_close_in_rank(
    result: pa.Table,
    values: pd.DataFrame,
    keys: list[str],
    quantiles: dict[str, float],
    slack: float,
):
    groups = {key: group["value"].to_numpy() for key, group in values.groupby(keys)}
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        group = groups[tuple(row[key] for key in keys)]
        estimates = [group.min(), *[row[name] for name in quantiles], group.max()]
        assert row["n"] == len(group) and estimates == sorted(estimates)
        for name, p in quantiles.items():
            assert (group < row[name]).sum() <= (p + slack) * len(group) + 1
            assert (group <= row[name]).sum() >= (p - slack) * len(group) - 1


def approx_series_quantiles(result, database):
    quantiles = {"q25": 0.25, "median": 0.5, "q75": 0.75, "p98": 0.98}
    _assert_close_in_rank(
        result,
        database.sql(build_sql("series_points")).df(),
        SERIES_KEY,
        quantiles,
        slack=0.005,
    )
    _create_temp_tables(database, result, "series_describe")
    select_min_max = "SELECT station_name, monitor_name, min_value, max_value FROM"
    _assert_queries_match(
        database, f"{select_min_max} result", f"{select_min_max} series_describe"
    )


def merged_label_percentiles(result, database):
    _create_temp_tables(database, result, "hourly_readings")
    periods_sql = "SELECT *, unnest([strftime(measured_at, '%Y-%m'), 'all']) AS period FROM hourly_readings"
    values = database.sql(periods_sql).df()
    _assert_close_in_rank(
        result,
        values,
        ["monitor_name", "period"],
        {"p50": 0.5, "p90": 0.9, "p98": 0.98},
        slack=0.015,
    )


def approx_network_activity(result, database):
    exact = database.sql("""
        WITH seen AS (
            SELECT measured_at::DATE AS day, station_id, monitor_code, count(*) AS n
            FROM measurements WHERE value IS NOT NULL GROUP BY ALL
        )
        SELECT reading_date,
               sum(n) FILTER (day = reading_date)::BIGINT AS n_values,
               count(DISTINCT station_id) FILTER (day = reading_date) AS stations_day,
               count(DISTINCT monitor_code) FILTER (day = reading_date) AS monitors_day,
               count(DISTINCT station_id) AS stations_week,
               count(DISTINCT monitor_code) AS monitors_week
        FROM (SELECT DISTINCT day AS reading_date FROM seen) JOIN seen ON day BETWEEN reading_date - 6 AND reading_date
        GROUP BY ALL ORDER BY ALL
    """).to_arrow_table()
    result = result.sort_by("reading_date")
    assert_same_rows(result.select([0, 1]), exact.select([0, 1]))
    for name in exact.column_names[2:]:
        assert result[name].to_pylist() == pytest.approx(
            exact[name].to_pylist(), rel=0.05
        )


def clipped_baselines(result, database):
    expected = []
    for sensor, readings in (
        database.sql(build_sql("hourly_readings")).df().groupby(SENSOR_KEY)
    ):
        history = [readings["value"]]
        while len(history) < 2 or len(history[-1]) < len(history[-2]):
            inliers = history[-1]
            history.append(
                inliers[
                    (inliers - inliers.mean()).abs() <= 3 * inliers.std(ddof=0) + 1e-9
                ]
            )
        stats = [
            len(readings),
            len(inliers),
            len(history) - 2,
            inliers.mean(),
            inliers.std(ddof=0),
            inliers.min(),
            inliers.max(),
        ]
        columns = [
            *SENSOR_KEY,
            "n",
            "n_kept",
            "n_rounds",
            "baseline",
            "spread",
            "kept_min",
            "kept_max",
        ]
        expected.append(dict(zip(columns, [*sensor, *stats])))
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))


def reference_two_way_levels(cells: pd.DataFrame) -> dict:
    """Fit each key's level by dense least squares. A tiny ridge penalty makes slot effects sum to 0 per connected component."""
    key_dummies, slot_dummies = (
        pd.get_dummies(cells[name], dtype=float) for name in ("key", "slot")
    )
    penalty = np.hstack(
        [
            np.zeros((slot_dummies.shape[1], key_dummies.shape[1])),
            1e-5 * np.eye(slot_dummies.shape[1]),
        ]
    )
    design = np.vstack([np.hstack([key_dummies, slot_dummies]), penalty])
    fitted = (
        design[: len(cells)]
        @ np.linalg.lstsq(design[: len(cells)], cells["value"].to_numpy())[0]
    )
    return dict(
        zip(
            key_dummies.columns,
            np.linalg.lstsq(design, np.append(fitted, np.zeros(len(penalty))))[0],
        )
    )


def station_day_effects(result, database):
    _create_temp_tables(database, result, "fine_particle_readings")
    cells_sql = "FROM fine_particle_readings SELECT station_id AS key, reading_date AS slot, avg(value) AS value"
    cells_sql += " GROUP BY ALL"
    raw_means_sql = f"SELECT key AS station_id, count(*) AS n_days, avg(value) AS raw_mean FROM ({cells_sql}) GROUP BY ALL"
    _assert_queries_match(
        database, "SELECT * EXCLUDE (adjusted_mean) FROM result", raw_means_sql
    )
    adjusted_means = dict(
        database.sql("SELECT station_id, adjusted_mean FROM result").fetchall()
    )
    assert adjusted_means == pytest.approx(
        reference_two_way_levels(database.sql(cells_sql).df()), abs=1e-6
    )


def _compute_daily_profiles(database) -> dict[tuple, np.ndarray]:
    readings = database.sql(build_sql("fine_particle_readings")).df()
    hourly_means = {
        key: rows.groupby(rows["measured_at"].dt.hour)["value"].mean()
        for key, rows in readings.groupby(SENSOR_KEY)
    }
    return {
        key: means.to_numpy() / means.mean()
        for key, means in hourly_means.items()
        if len(means) == 24 and means.mean()
    }


def _best_random_clustering_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(5), []
    for _ in range(20):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(50):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == n].mean(axis=0)
                    for n in np.unique(sq_distances.argmin(axis=1))
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray, k: int
) -> None:
    k = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(k))
    centroid_distances = np.linalg.norm(
        points[:, None]
        - np.array([points[labels == n].mean(axis=0) for n in range(k)]),
        axis=2,
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (distances**2).sum() <= 1.25 * _best_random_clustering_cost(
        points, k
    ) + 1e-18


def daily_shape_clusters(result, database):
    profiles = _compute_daily_profiles(database)
    rows = result.to_pandas().set_index(SENSOR_KEY)
    assert sorted(rows.index) == sorted(profiles)
    if profiles:
        points = np.array([profiles[sensor] for sensor in rows.index])
        assert_good_clustering(
            points, rows["cluster_no"].to_numpy(), rows["distance"].to_numpy(), 4
        )


def assert_good_neighbours(
    vectors: dict[tuple, np.ndarray], result: pa.Table, k: int
) -> None:
    """Check k-NN ranks, distances and recall. Columns are read by position: group, name, rank, other group, other name, distance."""
    groups = np.array([group for group, _ in vectors])
    points = np.array(list(vectors.values()))
    neighbours_by_key = {key: [] for key in vectors}
    for group, name, *neighbour in sorted(zip(*result.to_pydict().values())):
        neighbours_by_key[group, name].append(neighbour)
    hits = []
    for (group, name), neighbours in neighbours_by_key.items():
        nearest = np.sort(
            np.linalg.norm(points[groups != group] - vectors[group, name], axis=1)
        )[:k]
        assert [rank for rank, *_ in neighbours] == list(range(1, len(nearest) + 1))
        assert len(
            {
                (other_group, other_name)
                for _, other_group, other_name, _ in neighbours
                if other_group != group
            }
        ) == len(nearest)
        true_distances = [
            np.linalg.norm(vectors[other_group, other_name] - vectors[group, name])
            for _, other_group, other_name, _ in neighbours
        ]
        assert [distance for *_, distance in neighbours] == pytest.approx(
            sorted(true_distances), abs=1e-9
        )
        hits += [distance <= nearest[-1] + 1e-9 for distance in true_distances]
    assert sum(hits) >= 0.9 * len(hits)


def similar_sensors(result, database):
    assert_good_neighbours(_compute_daily_profiles(database), result, 5)


def _compute_error_ratio(
    database, estimate_col: str, baseline_col: str, actual_col: str
) -> tuple[int, float]:
    _assert_no_rows(
        database,
        f"FROM result WHERE (isfinite({estimate_col}) AND {estimate_col} >= 0) IS NOT TRUE",
    )
    mae_ratio_sql = f"SELECT count({actual_col}), avg(abs({estimate_col} - {actual_col})) / avg(abs({baseline_col} - {actual_col})) FROM result"
    return database.sql(mae_ratio_sql).fetchall()[0]


def _reading_pairs_sql(hours: int) -> str:
    return f"""
        FROM fine_particle_readings AS earlier JOIN fine_particle_readings AS later USING (station_id, monitor_code)
        WHERE later.measured_at = earlier.measured_at + INTERVAL {hours} HOURS
    """


def next_day_forecast(result, database):
    _create_temp_tables(database, result, "fine_particle_readings")
    select_clause = "SELECT station_id, monitor_code, later.measured_at, later.value AS actual, earlier.value AS baseline"
    _assert_queries_match(
        database,
        "SELECT * EXCLUDE (forecast) FROM result",
        f"{select_clause} {_reading_pairs_sql(24)} AND later.measured_at >= {_HOLDOUT_START_SQL}",
    )
    n, ratio = _compute_error_ratio(database, "forecast", "baseline", "actual")
    assert n < 2000 or ratio < 0.95


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def limit_warning(result, database):
    _create_temp_tables(database, result, "fine_particle_readings")
    select_clause = "SELECT station_id, monitor_code, earlier.measured_at, earlier.value, later.value > 35 AS exceeded"
    expected_sql = f"{select_clause} {_reading_pairs_sql(6)} AND earlier.measured_at >= {_HOLDOUT_START_SQL}"
    _assert_queries_match(
        database, "SELECT * EXCLUDE (probability) FROM result", expected_sql
    )
    _assert_no_rows(
        database, "FROM result WHERE (probability BETWEEN 0 AND 1) IS NOT TRUE"
    )
    if result.num_rows >= 2000:
        rows = result.to_pandas()
        model_auc, baseline_auc = (
            _roc_auc(rows[score_col], rows["exceeded"])
            for score_col in ("probability", "value")
        )
        assert model_auc > max(0.75, baseline_auc)


def estimate_missing_particles(result, database):
    _create_temp_tables(database, result, "hourly_readings")
    expected_sql = f"""
        WITH levels AS (
            SELECT station_id, measured_at,
                   avg(value) FILTER (monitor_name = 'PM2.5') AS actual,
                   avg(value) FILTER (monitor_name = 'PM10') AS coarse
            FROM hourly_readings WHERE value >= 0 GROUP BY ALL
        )
        SELECT station_id, measured_at, actual, baseline
        FROM levels
        JOIN (SELECT station_id, median(actual) AS baseline FROM levels WHERE measured_at < {_HOLDOUT_START_SQL} GROUP BY ALL)
            USING (station_id)
        WHERE measured_at >= {_HOLDOUT_START_SQL} AND coarse IS NOT NULL AND baseline IS NOT NULL
    """
    _assert_queries_match(
        database, "SELECT * EXCLUDE (estimate) FROM result", expected_sql
    )
    n, ratio = _compute_error_ratio(database, "estimate", "baseline", "actual")
    assert n < 1000 or ratio <= 0.7


def sensor_calibration(result, database):
    _create_temp_tables(database, result, "fine_particle_readings")
    expected_sql = f"""
        WITH agreed AS (
            SELECT station_id, monitor_code, measured_at, value, median(value) OVER hour AS consensus
            FROM fine_particle_readings
            WINDOW hour AS (PARTITION BY station_id, measured_at)
            QUALIFY count(*) OVER hour >= 3
        )
        FROM agreed
        QUALIFY measured_at >= {_HOLDOUT_START_SQL}
            AND count(*) FILTER (measured_at < {_HOLDOUT_START_SQL}) OVER (PARTITION BY station_id, monitor_code) >= 48
    """
    _assert_queries_match(
        database, "SELECT * EXCLUDE (calibrated) FROM result", expected_sql
    )
    n, ratio = _compute_error_ratio(database, "calibrated", "value", "consensus")
    assert n < 500 or ratio < 1
    assert result.group_by(SENSOR_KEY).aggregate([]).num_rows < 20 or ratio < 0.7


def weather_adjusted_levels(result, database):
    _create_temp_tables(database, result, "hourly_readings")
    expected_sql = """
        SELECT station_id, monitor_name, reading_date, count(*) AS n_hours, avg(level) AS raw_mean
        FROM (
            SELECT station_id, monitor_name, reading_date, measured_at, avg(value) AS level FROM hourly_readings
            WHERE value >= 0 AND monitor_name IN ('PM2.5', 'PM10', 'O3', 'NO', 'NO2', 'NOx', 'CO', 'SO2', 'Soot')
            GROUP BY ALL
        )
        GROUP BY ALL
    """
    _assert_queries_match(
        database,
        "SELECT * EXCLUDE (adjusted_mean, weather_effect) FROM result",
        expected_sql,
    )
    _assert_no_rows(
        database,
        "FROM result WHERE (isfinite(adjusted_mean) AND adjusted_mean >= 0) IS NOT TRUE",
    )


def sensor_fault_scores(result, database):
    _create_temp_tables(database, result, "hourly_slots")
    daily_counts_sql = """
        SELECT station_id, monitor_code, measured_at::DATE AS reading_date,
               count(*) FILTER (isfinite(value) AND value > -999) AS n_hours
        FROM hourly_slots GROUP BY ALL
    """
    reason_expr = """CASE
        WHEN n_hours < 18 THEN 'too_few_hours'
        WHEN count_if(n_hours >= 18) OVER (PARTITION BY station_id, monitor_code) < 10 THEN 'too_few_days'
    END AS unscored_reason"""
    actual_sql = "SELECT station_id, monitor_code, reading_date, n_hours, unscored_reason FROM result"
    _assert_queries_match(
        database, actual_sql, f"SELECT *, {reason_expr} FROM ({daily_counts_sql})"
    )
    scored_condition = (
        "isfinite(fault_score) AND (likely_fault IS NULL) = (fault_score <= 5)"
    )
    unscored_condition = "fault_score IS NULL AND likely_fault IS NULL"
    _assert_no_rows(
        database,
        f"FROM result WHERE IF(unscored_reason IS NULL, {scored_condition}, {unscored_condition}) IS NOT TRUE",
    )
