"""Tests for reusable operators against brute-force reference implementations."""

from datetime import date
from itertools import accumulate, combinations
from random import Random
from statistics import correlation

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    ntile,
    percent_rank,
    shiftright,
)

from feedlens.operators import clustering, ordering
from feedlens.operators.components import connected_components
from feedlens.operators.correlation import pairwise_correlation
from feedlens.operators.ordering import (
    with_rank,
    with_increasing_ids,
    with_running_aggregate,
)
from feedlens.operators.ranking import with_ntile_and_percent_rank
from feedlens.operators.series import (
    transform_series,
    isotonic_regression,
    first_index_at_least,
    summarise_series,
)
from feedlens.session import overriding
from feedlens.sources.tables import literal_table
from tests.comparing import assert_rows_equal, to_tuples

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
small_numbers = st.integers(-5, 5)


@pytest.fixture
def many_tasks(spark):
    """Yield the Spark session with AQE partition coalescing disabled and a small Arrow batch size."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overriding(spark, overrides):
        yield spark


@pytest.mark.parametrize("descending", [True, False])
def test_rank_within_group_matches_brute_force(many_tasks, descending):
    rng = Random(1)
    scores = [0] * 9 + [
        1,
        -1,
        2**63 - 1,
        2**63 - 2,
        -(2**63),
        10**9,
        10**9 + 1,
        *range(990, 1010),
    ]
    rows = [(rng.choice(["a", "b", None]), rng.choice(scores)) for _ in range(300)]
    df = literal_table(many_tasks, rows, "kind string, score bigint")
    sign = 1 if descending else -1
    expected = [
        (kind, score, 1 + sum(k == kind and sign * s > sign * score for k, s in rows))
        for kind, score in rows
    ]
    assert_rows_equal(
        with_rank(df, "rank", col("score"), ["kind"], descending), expected
    )


@pytest.mark.parametrize(
    "aggregate, combine", [(F.sum, int.__add__), (F.max, max), (F.min, min)]
)
def test_running_aggregate_accumulates_across_buckets(many_tasks, aggregate, combine):
    values = [Random(n).randrange(-50, 50) for n in range(100)]
    df = literal_table(many_tasks, list(enumerate(values)), "n int, value int")
    running_df = with_running_aggregate(
        df,
        "so_far",
        col("value"),
        order=["n"],
        band=shiftright("n", 3),
        aggregate=aggregate,
    )
    assert_rows_equal(
        running_df, list(zip(range(100), values, accumulate(values, combine)))
    )


def test_sparse_keys_are_split_into_few_balanced_buckets(many_tasks, monkeypatch):
    def spy_with_openings(
        bucketed_df, *args, original_with_openings=ordering._with_openings
    ):
        bucket_sizes.extend(
            size for _, size in bucketed_df.groupBy("_band").count().collect()
        )
        return original_with_openings(bucketed_df, *args)

    bucket_sizes = []
    df = many_tasks.range(0, 4000 << 20, 1 << 20)
    monkeypatch.setattr(ordering, "_with_openings", spy_with_openings)
    numbered_df = with_running_aggregate(df, "nth", lit(1), order=["id"], total="of")
    assert_rows_equal(numbered_df, [(n << 20, n + 1, 4000) for n in range(4000)])
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 1000


def test_ntile_and_percent_rank_match_window_functions(many_tasks):
    rng = Random(2)
    rows = [
        (
            size if size != 6 else None,
            str(item) if item else None,
            rng.choice([1, 1, 2, item]),
        )
        for size in (1, 2, 3, 4, 5, 6, 7, 101)
        for item in range(size)
    ]
    df = literal_table(many_tasks, rows, "kind int, item string, measure int")
    window = Window.partitionBy("kind")
    expected_df = df.select(
        "*",
        ntile(4).over(window.orderBy("measure", asc_nulls_last("item"))),
        F.round(100 * percent_rank().over(window.orderBy("measure")), 1),
    )
    assert_rows_equal(
        with_ntile_and_percent_rank(df, "measure", "item", ["kind"]),
        to_tuples(expected_df),
    )


@pytest.mark.parametrize("after", [None, -9, 2**40])
def test_ids_are_unique_and_monotonically_increasing(many_tasks, after):
    positions = [(n,) for n in Random(3).sample(range(500), 200) + [250] * 100]
    df = literal_table(many_tasks, positions, "position int")
    rows_with_ids = sorted(to_tuples(with_increasing_ids(df, ["position"], lit(after))))
    ids = [row_id for _, row_id in rows_with_ids]
    assert len(ids) == 300 and ids == sorted(set(ids)) and ids[0] > max(after or 0, 0)


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = Random(4).sample(range(10_000), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring),
    ]
    components_df = connected_components(
        literal_table(spark, edges * 2, "one int, other int")
    )
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert_rows_equal(components_df, expected)


def test_correlations_merge_across_blocks(many_tasks):
    rng = Random(5)
    series = {
        "constant": dict.fromkeys(range(90), 0.1),
        "far": {n: 1e5 + n + rng.gauss(0, 9) for n in range(90) if n % 7},
        "lone": {200: 1.0},
        "noise": {n: rng.random() for n in range(90) if n % 3},
        "opposite": {n: -float(n) for n in range(30, 120)},
    }
    expected = []
    for a, b in combinations(series, 2):
        if shared_keys := series[a].keys() & series[b].keys():
            samples = [series[a][n] for n in shared_keys], [
                series[b][n] for n in shared_keys
            ]
            expected.append(
                (
                    a,
                    b,
                    len(shared_keys),
                    None if a == "constant" else correlation(*samples),
                )
            )
    rows = [
        (n, name, value)
        for name, values in series.items()
        for n, value in values.items()
    ]
    df = literal_table(many_tasks, rows, "subject int, variable string, value double")
    assert_rows_equal(
        pairwise_correlation(df, "subject", "variable", "value"), expected
    )


def test_single_outlier_gets_its_own_cluster(spark):
    rng = Random(6)
    centroids = [(0, 0), (20, 0), (0, 20)]
    rows = [(n % 3, [rng.gauss(x, 1) for x in centroids[n % 3]]) for n in range(3000)]
    rows = [
        (label, list(enumerate(point))) for label, point in [*rows, (3, [900.0, 900.0])]
    ]
    df = literal_table(
        spark, rows, "truth int, point array<struct<dimension:int,value:double>>"
    )
    pairs = set(
        to_tuples(clustering.with_cluster(df, "found", "point", 4).drop("point"))
    )
    assert len(pairs) == 4 and {cluster_id for _, cluster_id in pairs} == {0, 1, 2, 3}


def test_kernels_receive_complete_series_in_date_order(many_tasks):
    lengths = [1, 1, 6, 7, 8, 14, 1, 30, 2] * 3
    rows = [
        (n % 2, n, date(2021, 1, d), d)
        for n, k in enumerate(lengths)
        for d in range(k, 0, -1)
    ]
    df = literal_table(many_tasks, rows, "parity int, n int, day date, value bigint")
    series_args = df, ["parity", "n"], "day", ["value"]

    running_df = transform_series(
        *series_args, lambda days, values: values.cumsum(), "total bigint"
    )
    assert_rows_equal(running_df, [(*row, row[3] * (row[3] + 1) // 2) for row in rows])
    lengths_df = summarise_series(
        *series_args, lambda days, v: (len(v),) if len(v) > 1 else None, "k int"
    )
    assert_rows_equal(
        lengths_df, [(n % 2, n, k) for n, k in enumerate(lengths) if k > 1]
    )


@deterministic_settings
@given(st.lists(st.tuples(small_numbers, small_numbers), min_size=1, max_size=70))
def test_first_index_at_least_matches_linear_search(pairs):
    values, targets = np.array(pairs).T
    n = len(pairs)
    expected = [
        next((j for j in range(i, n) if values[j] >= targets[i]), n) for i in range(n)
    ]
    assert first_index_at_least(values, targets).tolist() == expected


@deterministic_settings
@given(st.lists(small_numbers, min_size=1, max_size=12))
def test_isotonic_regression_matches_min_max_formula(values):
    n = len(values)
    expected = [
        max(min(np.mean(values[a : b + 1]) for b in range(i, n)) for a in range(i + 1))
        for i in range(n)
    ]
    assert isotonic_regression(np.array(values)) == pytest.approx(expected)
