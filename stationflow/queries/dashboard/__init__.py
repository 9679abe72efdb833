"""Queries for the dashboard's KPIs, selector options and panels."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import distributions, overview, selections, series, timelines
from stationflow.plans import dashboard
from stationflow.queries import read_facts_and_monitors
from stationflow.schema import SERIES_KEY
from stationflow.sources.scratch import new_scratch_path
from stationflow.sources.tables import Tables


def _build_series_index(spark: SparkSession, data_dir: str) -> series.SeriesIndex:
    return series.SeriesIndex(Tables(spark, data_dir).network)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts with a non-null value, with their names and unit."""
    return series.get_observations(Tables(spark, data_dir).network)


def observations_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations sorted and ranked by time."""
    return series.rank_observations_by_time(Tables(spark, data_dir).network)


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide KPIs."""
    return overview.network_kpis(
        overview.summarize_sensors(Tables(spark, data_dir)["measurements"])
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs formatted for display."""
    return overview.kpi_cards(network_kpis(spark, data_dir))


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs by quantity and month, with subtotals."""
    return overview.kpi_drilldown(*read_facts_and_monitors(spark, data_dir))


def observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by name and the default selection."""
    network = Tables(spark, data_dir).network
    return overview.observation_summary(
        overview.summarize_sensors(network.measurements), network
    )


def selector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the station and monitor selectors."""
    network = Tables(spark, data_dir).network
    return overview.selector_options(
        overview.summarize_sensors(network.measurements), network
    )


def series_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit that labels each series' chart axes."""
    return series.overview(
        series.summarize_named_sensors(Tables(spark, data_dir).network)
    ).select(*SERIES_KEY, "unit")


def series_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user selection to a summary of its series, if it has data."""
    tables = Tables(spark, data_dir)
    return series.resolve_selections(tables["series_picks"], tables.network)


def time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart points for each selected series."""
    tables = Tables(spark, data_dir)
    return timelines.build_time_series(
        series.SeriesIndex(tables.network, tables["series_picks"])
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 200 time buckets, preserving each bucket's min and max."""
    return timelines.downsample(_build_series_index(spark, data_dir))


def series_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of up to 200 points per series."""
    return timelines.sample(_build_series_index(spark, data_dir))


def series_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for each series."""
    return distributions.describe(_build_series_index(spark, data_dir))


def series_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' statistics formatted for display."""
    return distributions.stats_table(series_describe(spark, data_dir))


def series_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of each series."""
    return distributions.histogram(_build_series_index(spark, data_dir))


def weekday_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each series by weekday."""
    return distributions.weekday_box(_build_series_index(spark, data_dir))


def weekday_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points beyond the whiskers of the weekday box plots."""
    return distributions.weekday_outliers(_build_series_index(spark, data_dir))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical weekly profile of each series."""
    return distributions.weekly_profile(_build_series_index(spark, data_dir))


def selection_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart, histogram, box plot and statistics panels for each user selection."""
    tables = Tables(spark, data_dir)
    return selections.build_selection_panels(tables.network, tables["series_picks"])


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return the index of published series."""
    panels = dashboard.publish_dashboard(
        Tables(spark, data_dir).network, new_scratch_path(spark, "dashboard")
    )
    return dashboard.build_published_index(panels)
