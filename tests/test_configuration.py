"""Tests for roster and catalog parsing. All documents, valid or malformed, are synthetic."""

from stationflow.operators import configuration
from stationflow.plans import inputs
from tests.building import make_df, collect_sorted


def test_roster_entries_require_canonical_id_and_object_value(spark):
    body = r"""{
        "1": {"name": "Replaced", "monitors": ["x"]},
        "0": {"name": " [old] Peña", "monitors": ["b", "[a]", "b"]},
        "1": {"name": "First", "name": null, "monitors": []},
        "2": {"name": "{Two}", "monitors": "[\"a\"]"},
        "3": {"monitors": ["gone"]},
        "3": "{\"monitors\": []}",
        "04": {}, "-5": {}, " 6": {}, "1234567890123456789": {}, "notes": {}
    }"""
    assert collect_sorted(
        configuration.parse_station_roster(make_df(spark, "roster_files", [(7, body)]))
    ) == [
        (7, 0, " [old] Peña", ["b", "[a]", "b"], 3),
        (7, 1, "", [], 0),
        (7, 2, "{Two}", None, None),
    ]


def test_last_entry_in_latest_catalog_wins_without_merging_fields(spark):
    old_catalog = """{"stations": {
        "1": {"codes": {"A": {"label": "Old", "unit": "old"}, "B": {"label": "[b]", "unit": null}}}
    }}"""
    new_catalog = """{"stations": {
        "9": {"codes": {"A": {"label": "Nine", "unit": "ppb"}, "C": {"label": "First"}, "C": {"label": null}}},
        "1": {"codes": {"A": {"label": "One"}, "B": "not an object", "D": {}}},
        "2": {"codes": ["E"]}
    }}"""
    assert collect_sorted(
        configuration.parse_monitor_catalog(
            make_df(spark, "catalog_files", [(2, new_catalog), (1, old_catalog)])
        )
    ) == [
        ("A", "One", "", 2),
        ("B", "[b]", None, 1),
        ("C", None, "", 2),
        ("D", "D", "", 2),
    ]


def test_malformed_documents_are_logged_and_skipped(spark, caplog):
    rosters_df = make_df(
        spark,
        "roster_files",
        enumerate(['{"1": {}}', None, "[]", '{"1": {}', '{"1": {}} x']),
    )
    assert collect_sorted(inputs.read_roster(rosters_df), "roster_id") == [(0,)]
    reasons = collect_sorted(
        configuration.find_malformed_documents(rosters_df), "roster_id", "reason"
    )
    assert reasons == [
        (1, "no_body"),
        (2, "not_an_object"),
        (3, "bad_json"),
        (4, "bad_json"),
    ]
    assert (
        "2 unreadable documents (bad_json), the first with roster_id 3" in caplog.text
    )
