"""Tests for monitoring jobs against hand-computed or brute-force results."""

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from feedlens.feeds import FEEDS
from feedlens.plans.ingestion.fetching import find_page_gaps
from feedlens.plans.monitoring.runs import audit_reconciliation, find_feed_outages
from feedlens.plans.monitoring.spelling import find_label_variants
from tests.building import make_rows, page
from tests.comparing import assert_rows_equal, run_sql


def at_hour(hour: int) -> datetime:
    return datetime(2021, 3, 14, hour)


def test_reconciliation_attributes_rows_to_most_recently_started_run(spark, tables):
    runs = [
        (1, at_hour(1), at_hour(9), 2),
        (2, at_hour(3), at_hour(4), 1),
        (3, at_hour(3), at_hour(5), None),
        (4, None, at_hour(9), 5),
    ]
    input_dir = tables(
        load_audit=[
            {"feed_name": "vaccination", **run}
            for run in make_rows("id started_at completed_at rows_inserted", runs)
        ],
        raw_vaccination=[{"ingested_at": at_hour(hour)} for hour in (0, 1, 2, 3, 5, 6)]
        + [{}],
    )
    result_df = audit_reconciliation(spark, input_dir).select(
        "audit_id", "rows_found", "difference"
    )
    assert_rows_equal(
        result_df, [(1, 2, 0), (2, 0, -1), (3, 2, 2), (4, 0, -5), (None, 3, 3)]
    )


def test_outage_spans_id_gaps_and_interleaved_feeds(spark, tables):
    runs = [
        (1, "f", "FAILED", at_hour(1)),
        (2, "g", "SUCCESS", at_hour(2)),
        (2**40, "f", "NO_DATA", at_hour(3)),
        (2**41, "f", None, at_hour(4)),
        (2**42, "f", "FAILED", at_hour(5)),
    ]
    input_dir = tables(load_audit=make_rows("id feed_name status completed_at", runs))
    outages_df = find_feed_outages(spark, input_dir).drop("feed_name", "began_at")
    assert_rows_equal(
        outages_df, [(1, 2**40, 2, 1, at_hour(4)), (2**42, 2**42, 1, 1, None)]
    )


def test_failed_pages_are_reported_as_gaps(spark, tables):
    statuses = {0: 200, 2: 500, 4: None, 6: 200, 8: 500}
    pages = [
        page([{}, {}], page_offset=offset, http_status=status)
        for offset, status in statuses.items()
    ]
    gaps_df = find_page_gaps(spark, tables(feed_pages=pages)).drop(
        "run_id", "feed_name"
    )
    assert_rows_equal(gaps_df, [(2, 5, 4), (8, None, None)])


@pytest.mark.parametrize(
    "bodies, gaps",
    [
        ([[{}, {}], None, []], [(2, 3, 2)]),
        ([None, "[{", [], None], [(0, 3, 4)]),
        ([[{}, {}], [], None], []),
        ([[{}], [], []], []),
    ],
)
def test_failed_last_page_is_a_gap_unless_past_end_of_feed(spark, tables, bodies, gaps):
    pages = [
        page(body, page_offset=2 * page_index, http_status=500 if body is None else 200)
        for page_index, body in enumerate(bodies)
    ]
    assert_rows_equal(
        find_page_gaps(spark, tables(feed_pages=pages)).drop("run_id", "feed_name"),
        gaps,
    )


def test_label_variants_include_all_less_frequent_spellings(spark, data_dir):
    spellings_by_label = defaultdict(list)
    for feed in FEEDS:
        table = run_sql(f"FROM {feed.table}", data_dir)
        for column in (field.name for field in feed.fields if field.dtype == "string"):
            for spelling, count in Counter(
                table[column].drop_null().to_pylist()
            ).items():
                label = unicodedata.normalize("NFKC", spelling.strip(" ")).casefold()
                spellings_by_label[feed.name, column, label].append((-count, spelling))

    expected = []
    for (feed_name, column, _), spellings in spellings_by_label.items():
        (neg_max_count, canonical), *variants = sorted(spellings)
        expected += [
            (feed_name, column, variant, -n, canonical, -neg_max_count)
            for n, variant in variants
        ]
    assert_rows_equal(find_label_variants(spark, data_dir), expected)
