"""Tests for page fetching and record parsing. The malformed response bodies are synthetic."""

import io
import json
from datetime import timedelta
from http.client import IncompleteRead
from urllib import error, parse, request

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from feedlens.feeds import DEATHS
from feedlens.functions.calendar import utc_now
from feedlens.plans.ingestion.fetching import (
    apply_fetch_limit,
    replay_page_requests,
    feed_scan,
    fetch_feeds,
    find_page_gaps,
    request_outcomes,
)
from feedlens.plans.ingestion.page_loads import fetch_and_load, ingest_feeds
from feedlens.schemas import PAGES, to_ddl
from feedlens.sources.fetchers import (
    ArchiveFetcher,
    PageRequest,
    PageResponse,
    fetch_over_http,
)
from feedlens.sources.json_text import parts
from feedlens.sources.paged_feed import FORMAT, _EndpointReader, register_paged_feed
from feedlens.sources.pages import explode_page_elements, read_page_files
from feedlens.sources.tables import read_table
from feedlens.storage.folders import Folder
from tests.building import make_rows, page
from tests.comparing import assert_rows_equal, to_tuples

REQUEST = PageRequest(1, 1, "vaccination", "https://feeds.example/v.json", 10, 5)
JSON_FRAGMENTS = [*'[]{},:" 10-.e\\', '"a"', '{"a":', "null", "[1,", "{}", "1]", "[]}"]


def test_request_outcomes_validates_entire_body_as_json(spark, tables):
    invalid_bodies = [
        None,
        "",
        " ",
        "[1,]",
        "[1",
        "[1] x",
        "[1][2]",
        "[1]]",
        "[1],2",
        "['a']",
        "[NaN]",
    ]
    outcome_by_body = {
        **dict.fromkeys(invalid_bodies, "not_json"),
        **dict.fromkeys(["{}", "null", "3", '"[1]"'], "not_array"),
        **dict.fromkeys(["[]", "\n[ ]\n"], "empty"),
        **dict.fromkeys(["[null]", '[{"a":1,"a":2}]'], "ok"),
    }
    input_dir = tables(
        feed_pages=[page(body, run_id=n) for n, body in enumerate(outcome_by_body)]
    )
    actual_df = request_outcomes(read_table(spark, input_dir, "feed_pages")).select(
        "run_id", "outcome"
    )
    assert_rows_equal(actual_df, list(enumerate(outcome_by_body.values())))


def test_feed_scan_preserves_source_elements(spark, tables):
    elements = [
        {"state": 'é\n"\\', "covid_19_deaths": 12, "geo": {"b": [1.5, None], "a": {}}},
        '{"state":"looks like an object"}',
        None,
        [{"state": "nested"}],
        {"State": "capital", "state": None, "location": "", "datavalue": 10**30},
    ]
    rows = feed_scan(
        spark, tables(feed_pages=[page(elements, page_offset=2**40)])
    ).collect()
    assert [json.loads(row.record) for row in sorted(rows)] == elements
    assert [
        (r.src_pos - 2**40, r.is_object, r.place, r.value_text) for r in sorted(rows)
    ] == [
        (0, True, 'é\n"\\', "12"),
        (1, False, None, None),
        (2, False, None, None),
        (3, False, None, None),
        (4, True, "", str(10**30)),
    ]


def test_feed_scan_preserves_edge_case_elements_and_adjacent_records(spark, tables):
    numbers = ["1" * 1001, "1" * 40, "1e400", "1.50", "-0", "2E+3"]
    edge_cases = {f'{{"covid_19_deaths": {number}}}': number for number in numbers} | {
        "[" * 50_000 + "]" * 50_000: None,
        f'{{"{"k" * 50_001}":1,"datavalue":"\\u00e9"}}': "é",
        f'{{"topic":"{"x" * 21_000_000}"}}': None,
        '{"datavalue":"first","datavalue":"last"}': "last",
    }
    input_dir = tables(
        feed_pages=[page(f'[{{"state":"A"}}, {text} ,7]') for text in edge_cases]
    )
    expected = [
        row
        for text, value in edge_cases.items()
        for row in [
            ("A", None, '{"state":"A"}'),
            (None, value, text),
            (None, None, "7"),
        ]
    ]
    original_conf = spark.conf.getAll
    assert [
        row[5:] for row in sorted(to_tuples(feed_scan(spark, input_dir)))
    ] == expected
    assert spark.conf.getAll == original_conf


def test_feed_scan_preserves_numeric_literal_text(spark, tables):
    integers = ["0", "-0", "7", "-120", "9" * 19, "9" * 20, "1" + "0" * 38]
    fractions = [
        "",
        ".0",
        ".5",
        ".50",
        ".000001",
        ".0000001",
        "." + "3" * 19,
        "." + "3" * 39,
    ]
    numbers = [integer + fraction for integer in integers for fraction in fractions]
    input_dir = tables(
        feed_pages=[page(f'[{{"datavalue":{number}}}]') for number in numbers]
    )
    expected = [(number, f'{{"datavalue":{number}}}') for number in numbers]
    assert_rows_equal(
        feed_scan(spark, input_dir).select("value_text", "record"), expected
    )


def test_ingest_rejects_only_the_record_with_numeric_overflow(
    spark, tables, output_dir
):
    body = f'[{{"state":1.50}},{{"covid_19_deaths":{"1" * 1001}}},{{"covid_19_deaths":7.9}}]'
    audit_df = ingest_feeds(
        spark, tables(feed_pages=[page(body)]), output_dir, feeds=[DEATHS]
    )
    assert_rows_equal(audit_df.select("rows_inserted", "rows_failed"), [(2, 1)])
    stored_df = read_table(spark, output_dir, DEATHS.table).select(
        "state", "covid_19_deaths"
    )
    assert_rows_equal(stored_df, [("1.50", None), (None, 7)])


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS)).map("".join))
def test_json_splitting_matches_stdlib_parser(text):
    try:
        expected = json.loads(text)
    except ValueError:
        with pytest.raises(ValueError):
            parts(text)
        return
    actual = [(key, json.loads(part)) for key, part in parts(text)]
    if isinstance(expected, dict):
        assert dict(actual) == expected
    else:
        assert actual == (
            [(None, part) for part in expected] if isinstance(expected, list) else []
        )


def test_reads_page_files_from_partition_directories(spark, tmp_path):
    partition_dir = tmp_path / "feed_name=vaccination" / "run_id=3" / "page_offset=100"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page.json").write_text("[{},\n{}]")
    elements_df = explode_page_elements(read_page_files(spark, str(tmp_path)))
    assert_rows_equal(
        elements_df.select("feed_name", "run_id", "src_pos"),
        [("vaccination", 3, 100), ("vaccination", 3, 101)],
    )


def test_fetch_limit_counts_distinct_positions(spark, tables):
    positions = [(1, 2**40), (1, -3), (1, -3), (1, 70_000), (1, 5), (2, 9)]
    limited_df = apply_fetch_limit(
        spark, tables(deaths_records=make_rows("run_id src_pos", positions)), limit=3
    )
    assert_rows_equal(
        limited_df.select("run_id", "src_pos"), [(1, -3), (1, 5), (1, 70_000), (2, 9)]
    )


def test_source_continues_pagination_after_failed_requests(spark):
    def fetcher(page_request, timeout):
        if page_request.page_offset == 10:
            raise TimeoutError
        return PageResponse(
            503 if page_request.page_offset == 20 else 200,
            f"{page_request.page_size} {timeout}",
        )

    register_paged_feed(spark, fetcher)
    feed_options = {"endpoint": "https://feeds.example", "feed_name": "f", "run_id": 1}
    pages_df = spark.read.format(FORMAT).load(limit=35, page_size=10, **feed_options)
    assert_rows_equal(
        pages_df.select("page_offset", "http_status", "body"),
        [
            (0, 200, "10 30.0"),
            (10, None, None),
            (20, 503, "10 30.0"),
            (30, 200, "5 30.0"),
        ],
    )


def test_refetched_run_is_stored_and_ingested_once(spark, tmp_path, output_dir):
    def fetcher(page_request, timeout):
        return PageResponse(
            200,
            json.dumps(
                [{}] * min(page_request.page_size, 6 - page_request.page_offset)
            ),
        )

    landing_dir = str(tmp_path / "landing")
    for _ in range(2):
        outcomes_df = fetch_feeds(
            spark, landing_dir, run_id=8, limit=12, page_size=4, fetcher=fetcher
        )
    assert_rows_equal(
        outcomes_df.select("outcome", "last_pos"),
        [("ok", 3), ("ok", 5), ("empty", None)] * 3,
    )
    page_ids = to_tuples(read_table(spark, landing_dir, "feed_pages").select("page_id"))
    assert len(page_ids) == len(set(page_ids)) == 9
    audit_df = ingest_feeds(spark, landing_dir, output_dir).select(
        "run_id", "rows_inserted", "status"
    )
    assert_rows_equal(audit_df, [(8, 6, "SUCCESS")] * 3)


def test_full_feeds_are_fetched_and_loaded_by_default(spark, tmp_path, output_dir):
    def fetcher(page_request, timeout):
        if page_request.feed_name == "chronic_disease":
            raise RuntimeError("no fetcher for this feed")
        if page_request.feed_name == "vaccination":
            raise TimeoutError
        remaining = 12_000 - page_request.page_offset
        return PageResponse(
            200, json.dumps([{}] * min(page_request.page_size, remaining))
        )

    landing_dir = str(tmp_path / "landing")
    start_time = utc_now()
    outcomes_df = fetch_and_load(
        spark, landing_dir, output_dir, run_id=1, fetcher=fetcher
    )
    chronic, deaths, vaccination = sorted(outcomes_df.collect())
    assert deaths[:6] == ("covid_deaths", 3, 12_000, 12_000, 0, "SUCCESS")
    assert start_time < deaths.started_at < deaths.last_ingested < deaths.completed_at
    assert (
        timedelta(microseconds=deaths.data_age)
        == deaths.checked_at - deaths.last_ingested
    )
    assert (chronic.status, vaccination.status, vaccination.data_age) == (
        "FAILED",
        "NO_DATA",
        None,
    )
    assert_rows_equal(
        find_page_gaps(spark, landing_dir), [(1, "vaccination", 0, None, None)]
    )


def test_replay_does_not_replace_registered_live_source(spark, tables):
    register_paged_feed(spark, lambda page_request, timeout: PageResponse(200, "live"))
    replay_page_requests(spark, tables(feed_pages=[page([])]))
    pages_df = spark.read.format(FORMAT).load(
        endpoint="e", feed_name="f", run_id=1, limit=1
    )
    assert_rows_equal(pages_df.select("body"), [("live",)])


def test_http_request_sets_pagination_params_and_timeout(monkeypatch):
    def fake_urlopen(url, timeout):
        query = parse.parse_qs(parse.urlsplit(url).query)
        response = io.BytesIO(json.dumps([query, timeout]).encode())
        response.status = 200
        return response

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    response = fetch_over_http(REQUEST, 7)
    assert json.loads(response.body) == [
        {"$order": [":id"], "$offset": ["10"], "$limit": ["5"]},
        7,
    ]


def test_http_error_is_returned_as_response(monkeypatch):
    def fake_urlopen(url, timeout):
        raise error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert fetch_over_http(REQUEST, 7) == (429, "slow down")


def test_http_error_with_truncated_body_preserves_status(monkeypatch):
    class TruncatedBody(io.BytesIO):
        def read(self, *size):
            raise IncompleteRead(b"Bad Gate")

    def fake_urlopen(url, timeout):
        raise error.HTTPError(url, 502, "Bad Gateway", {}, TruncatedBody())

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert fetch_over_http(REQUEST, 7) == (502, None)


def test_reader_yields_large_pages_before_fetching_more(spark):
    def fetcher(page_request, timeout):
        buffered_offsets.append(page_request.page_offset)
        return PageResponse(200, body)

    body = json.dumps(["x" * 2**20])
    buffered_offsets = []
    yielded_offsets = []
    feed_options = {
        "endpoint": "e",
        "feed_name": "f",
        "run_id": "1",
        "page_size": "1",
        "limit": "21",
    }
    reader = _EndpointReader(
        {**feed_options, "connections": "1"}, fetcher, StructType.fromDDL(to_ddl(PAGES))
    )
    for batch in reader.read(*reader.partitions()):
        assert len(buffered_offsets) <= 2 and batch["body"].to_pylist() == [body] * len(
            buffered_offsets
        )
        yielded_offsets += batch["page_offset"].to_pylist()
        buffered_offsets.clear()
    assert yielded_offsets == list(range(21))


def test_fetch_limits_pages_per_output_file(spark, tmp_path):
    def fetcher(page_request, timeout):
        return PageResponse(
            200,
            "[{}]" if page_request.page_offset < 30 * page_request.page_size else "[]",
        )

    fetch_feeds(spark, str(tmp_path), fetcher=fetcher, feeds=[DEATHS], connections=1)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(row_counts) == 31 and max(row_counts) <= 8


def test_archive_fetcher_supports_random_access_with_bounded_cache(
    spark, tables, output_dir
):
    page_ids = range(0, 400 * spark.sparkContext.defaultParallelism, 2)
    input_dir = tables(feed_pages=[page([n], page_id=n) for n in reversed(page_ids)])
    pages_df = read_table(spark, input_dir, "feed_pages")
    fetcher = ArchiveFetcher.record(pages_df, Folder(spark, output_dir))
    for n in [*page_ids, *page_ids[::-50]]:
        assert fetcher(REQUEST._replace(page_id=n), 1) == (200, f"[{n}]")
        assert len(fetcher._answers) <= 64
    for unknown_id in (None, -1, 101, page_ids.stop):
        with pytest.raises(TimeoutError):
            fetcher(REQUEST._replace(page_id=unknown_id), 1)
