"""Upkeep jobs on small tables made up for the tests."""

from datetime import datetime

from skillgrid.plans import maintenance

POSTINGS = "id long, source_name string, source_vacancy_id string, collected_at timestamp, is_active boolean"


def test_payload_field_search_looks_at_the_top_level_only(spark):
    payloads = ['{"c": "5"}', '{"c": 5}', '{"c": 5.0}', '{"x": {"c": "5"}}', '{"c": [5]}', '["c"]', '{"c": 5} x', '{"C": "5"}', '{"c": null}', '{"c": true}']
    raw = spark.createDataFrame([(i, i + 100, p) for i, p in enumerate(payloads)], "id long, vacancy_id long, source_payload string")
    found = lambda value: sorted(tuple(r) for r in maintenance.payload_field_search(raw, "c", value).collect())
    assert found("5") == [(0, 100), (1, 101)]
    assert found("true") == [(9, 109)]
    assert found("[5]") == []


def test_postings_are_stale_only_without_any_recent_crawl(spark):
    old, new, cut = datetime(2025, 1, 1), datetime(2026, 1, 1), datetime(2026, 1, 1)
    postings = spark.createDataFrame(
        [(1, "s", "a", old, True), (2, "s", "b", old, True), (3, "s", "c", new, True), (4, "s", "d", old, False), (5, "t", "b", old, True)], POSTINGS
    )
    feed = spark.createDataFrame(
        [("f", 1, "s", new, '{"id": "b"}'), ("f", 2, "s", new, '{"id": "a"'), ("f", 3, "s", new, '{"title": "no id"}')],
        "file_name string, row_no long, source_name string, collected_at timestamp, payload string",
    )
    stale = maintenance.stale_postings(postings, feed, cut)
    assert {r["id"]: r["last_crawl"] for r in stale.collect()} == {1: old, 5: old}
    after = {r["id"]: r["is_active"] for r in maintenance.deactivate(postings, stale).collect()}
    assert after == {1: False, 2: True, 3: True, 4: False, 5: False}
