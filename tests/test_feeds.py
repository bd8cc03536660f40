"""Tests for the feed definitions."""

import pytest

from feedlens.feeds import BATCH_SIZE, CHRONIC, FEEDS, PAGE_SIZE, Field


def test_expected_feeds_are_defined_and_use_https():
    assert [feed.name for feed in FEEDS] == [
        "covid_deaths",
        "chronic_disease",
        "vaccination",
    ]
    assert {feed.endpoint.partition(":")[0] for feed in FEEDS} == {"https"}


def test_batch_size_is_smaller_than_page_size():
    assert 0 < BATCH_SIZE < PAGE_SIZE


def test_fallback_key_changes_only_target_field():
    updated_feed = CHRONIC.with_fallback("topic", "subject")
    assert set(updated_feed.fields) - set(CHRONIC.fields) == {
        Field("topic", "string", limit=255, fallback_keys=("subject",))
    }


def test_rejects_unknown_column_and_unsupported_type():
    with pytest.raises(ValueError, match="no column"):
        CHRONIC.with_fallback("subject", "topic")
    with pytest.raises(ValueError, match="unsupported type"):
        Field("ratio", "float")
