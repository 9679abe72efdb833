"""Parsing and reconciliation of the two types of network configuration document.

A *roster* lists the monitor codes to request for each station. A *catalogue* maps each code to a label and a unit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import json_text

_STATION_KEY_PATTERN = r"\A(?:0|[1-9][0-9]{0,17})\z"


def find_malformed_documents(documents: DataFrame) -> DataFrame:
    """Return rosters or catalogues that yield no rows because ``body`` is not a single JSON object, with a ``reason``."""
    reason = (
        F.when(F.isnull("body"), "no_body")
        .when(json_text.parse_array_document("body").isNotNull(), "not_an_object")
        .otherwise("bad_json")
    )
    return documents.filter(
        json_text.parse_object_document("body").isNull()
    ).withColumn("reason", reason)


def parse_station_roster(roster_files: DataFrame) -> DataFrame:
    """Return one row per roster and station, with its name (``''`` if missing) and ``monitors`` (null if not a list)."""
    entries = (
        roster_files.select(
            "roster_id",
            F.explode(json_text.parse_object_document("body")).alias("key", "entry"),
        )
        .filter(
            F.col("key").rlike(_STATION_KEY_PATTERN)
            & json_text.is_object(F.col("entry"))
        )
        .withColumn("entry", json_text.parse_object(F.col("entry")))
    )
    roster = entries.select(
        "roster_id",
        F.col("key").try_cast("bigint").alias("station_id"),
        F.coalesce(json_text.as_text(F.col("entry")["name"]), F.lit("")).alias(
            "station_name"
        ),
        json_text.parse_string_array(F.col("entry")["monitors"]).alias("monitors"),
    )
    return roster.withColumn("n_monitors", F.array_size("monitors"))


def parse_monitor_catalog(catalog_files: DataFrame) -> DataFrame:
    """Return each monitor code's label and unit, taken from its last entry in the latest catalogue that contains it.

    A missing label defaults to the code and a missing unit to ``''``. Explicit nulls are preserved.
    """

    def get_field(key: str, default: Column) -> Column:
        listing = F.col("listing")
        return F.when(
            F.map_contains_key(listing, key), json_text.as_text(listing[key])
        ).otherwise(default)

    stations = json_text.parse_object_entries(
        json_text.parse_object_document("body")["stations"]
    )
    codes = json_text.parse_object_entries(
        json_text.parse_object(F.col("station"))["codes"]
    )
    listings = (
        catalog_files.select(
            "catalog_id",
            F.posexplode(stations).alias("station_pos", "station_key", "station"),
        )
        .select(
            "catalog_id",
            "station_pos",
            F.posexplode(codes).alias("code_pos", "code", "listing"),
        )
        .filter(json_text.is_object(F.col("listing")))
        .withColumn("monitor_code", json_text.as_text(F.col("code")))
        .withColumn("listing", json_text.parse_object(F.col("listing")))
        .withColumns(
            {
                "monitor_name": get_field("label", F.col("monitor_code")),
                "unit": get_field("unit", F.lit("")),
            }
        )
    )
    latest = F.max(
        F.struct("catalog_id", "station_pos", "code_pos", "monitor_name", "unit")
    ).alias("last")
    return (
        listings.groupBy("monitor_code")
        .agg(latest)
        .select("monitor_code", "last.monitor_name", "last.unit", "last.catalog_id")
    )


def reconcile_config(
    roster: DataFrame, catalog: DataFrame, monitors: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Report whether each known code is requested, catalogued, registered and reporting, and if its label is stale.

    The four sources are unioned and aggregated once to avoid three joins.
    """
    label = F.struct("monitor_name", "unit")
    sources = [
        roster.selectExpr(
            "explode(monitors) AS monitor_code", "true AS requested"
        ).filter("monitor_code IS NOT NULL"),
        catalog.select("monitor_code", label.alias("catalogued")),
        monitors.select("monitor_code", label.alias("stored")),
        measurements.groupBy("monitor_code").agg(
            F.count("*").alias("facts"), F.count("value").alias("filled")
        ),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    per_code = unioned.groupBy("monitor_code").agg(
        *[F.max(name).alias(name) for name in unioned.columns[1:]]
    )
    return per_code.selectExpr(
        "monitor_code",
        "requested IS NOT NULL AS in_roster",
        "catalogued IS NOT NULL AS in_catalog",
        "stored IS NOT NULL AS registered",
        "coalesce(facts, 0) AS n_facts",
        "coalesce(filled, 0) AS n_values",
        "coalesce(stored != catalogued, false) AS stale",
    )
