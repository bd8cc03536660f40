"""Tests for secret scanning and its trigram prefilter. All credentials here are fake."""

import operator
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm.secret_scan import BASE_RULES, RULES, Rule, find_secrets
from feedlens.llm.trigrams import (
    MATCH_ALL,
    candidate_blocks,
    build_trigram_index,
    build_trigram_query,
)
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_docs_df

FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "passwd",
        "API_KEY",
        "apikey",
        "secret",
        "ſecret",
        "AKIA",
        "akia",
    ],
    *[
        "=",
        " = ",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "abcdef",
        "0123456789",
        "ABCDEFG",
        "x",
    ],
]


def collect_spans(findings_df) -> list[tuple]:
    rows = findings_df.collect()
    return [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in rows
    ]


def passes_prefilter(pattern: str, text: str) -> bool:
    query = build_trigram_query(pattern)
    return query == MATCH_ALL or query.fold(
        text.lower().__contains__, operator.and_, operator.or_
    )


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern.replace("}+", "}") for rule in RULES),
        *[
            r"ab+cde",
            r"(abc|d)ef",
            r"a(bc)?de{2,5}fg",
            r"(ab){4}c",
            r"[ab][cd][^x]efg|hij*k",
        ],
        *[r"^x(?!q)yz\d[0-7]{3}uv", r"(?:abc.|de)fgh", r"[a-h]{2}[a-h]xyz", r"abéde"],
    ],
)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_prefilter_has_no_false_negatives(pattern, data):
    assert passes_prefilter(
        pattern, data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    )


def test_prefilter_requires_all_trigrams_of_one_alternative():
    pattern = BASE_RULES[0].pattern
    assert passes_prefilter(pattern, "KEN oke tok") and not passes_prefilter(
        pattern, "toke passw secre api_ke"
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{16,}",
        "abc|d",
        "(abc)?",
        "ab.cd",
        r"abc\p{L}",
        "[a[bc]]xyz",
        "(?iu)sec",
    ],
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_postings_are_intersected_per_document(spark):
    docs_df = documents(
        spark, {0: "abcd", 1: "abc", 2: "bcd", 63: "BCD ABC", -1: "xyz", 64: "none"}
    )
    queries = [build_trigram_query("abcd"), build_trigram_query("xyz|abc")]
    blocks_df = candidate_blocks(build_trigram_index(docs_df), queries)
    assert_rows_equal(blocks_df, [(0, [1 - 2**63, 3 - 2**63]), (-1, [0, -(2**63)])])


@pytest.mark.parametrize("kept_index", [False, True])
def test_spans_match_full_scan(spark, kept_index):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghijklmn",
        "a" * 50_000,
        "0123456789abcdef " * 5000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(600)]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (20, texts[21]),
        (None, "secret=" + "x" * 12),
    ]
    docs_df = make_docs_df(spark, rows, "block", "spans")
    findings_df = find_secrets(
        docs_df, BASE_RULES, build_trigram_index(docs_df) if kept_index else None
    )
    expected = [(doc_id, plain.find_base_secrets(text)) for doc_id, text in rows]
    assert sorted(collect_spans(findings_df), key=str) == sorted(expected, key=str)


def test_extended_rules_add_spans_alongside_base_rules(spark):
    texts = ["token: ghp_" + "Zz9" * 12, "é -----BEGIN EC PRIVATE KEY-----"]
    assert sorted(collect_spans(find_secrets(documents(spark, texts)))) == [
        (0, [("assign", 0, 47), ("github_token", 7, 47)]),
        (1, [("private_key", 2, 32)]),
    ]


def test_handles_unindexed_rules_and_empty_input(spark):
    findings_df = find_secrets(
        documents(spark, ["a 12 3"]), [Rule("digits", r"\d+", min_length=2)]
    )
    assert collect_spans(findings_df) == [(0, [("digits", 2, 4)])]
    assert_rows_equal(find_secrets(documents(spark, [])), [])
