import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from postlens import schemas
from postlens.operators import graph, sketches
from postlens.plans import insights, text, text_sql
from postlens.plans.common_sql import with_ctes, word_list_sql
from tests.support import make_df, rows_of, run_sql, collect_sql_rows

EDGE_SCHEMA = {"source": "STRING", "target": "STRING", "weight": "BIGINT"}


def assert_is_quantile(value, probability, sorted_values):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert (
        lower_rank / len(sorted_values) - 0.005
        <= probability
        <= upper_rank / len(sorted_values) + 0.005
    )


def test_long_chain_is_one_connected_component(spark):
    nodes = random.Random(2).sample([f"n{n:03d}" for n in range(200)], 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [("z", "y")]
    components = graph.find_connected_components(
        make_df(spark, edges, {"high": "STRING", "low": "STRING"})
    )
    expected = [(node, "n000", 200) for node in sorted(nodes)] + [
        ("y", "y", 2),
        ("z", "y", 2),
    ]
    assert rows_of(components) == expected


def test_sharding_high_degree_node_preserves_pagerank(spark):
    rows = [("hub", f"n{n}", n + 1) for n in range(30)] + [
        (f"n{n}", "hub", 1) for n in range(9)
    ]
    edges = make_df(spark, rows, EDGE_SCHEMA)
    unsharded_ranks = dict(rows_of(graph.compute_pagerank(edges, iterations=3)))
    assert dict(
        rows_of(graph.compute_pagerank(edges, 3, links_per_shard=4))
    ) == pytest.approx(unsharded_ranks)
    assert sum(unsharded_ranks.values()) == pytest.approx(1)


def test_approx_distinct_authors_are_within_five_percent(spark, data_dir):
    exact_sql = with_ctes("""
        SELECT grain, period_id, count(DISTINCT author)
        FROM (SELECT "user".screen_name AS author, unnest(['day', 'month', 'all']) AS grain,
                     unnest([date_id, month_id, 0]) AS period_id
              FROM dated_staged WHERE date_id IS NOT NULL)
        WHERE author IS NOT NULL GROUP BY ALL""")
    estimates = rows_of(insights.approx_distinct_authors(spark, data_dir))
    for estimate, exact in zip(
        estimates, collect_sql_rows(data_dir, exact_sql), strict=True
    ):
        assert estimate[:2] == exact[:2] and estimate[2] == pytest.approx(
            exact[2], rel=0.05, abs=2
        )


def assert_frequent_items(estimates, exact_counts: Counter, support, error):
    total = exact_counts.total()
    assert {item for item, n in exact_counts.items() if n >= support * total} <= {
        r[0] for r in estimates
    }
    for item, occurrences, reported_total in estimates:
        assert (
            reported_total == total and exact_counts[item] >= (support - error) * total
        )
        assert abs(occurrences - exact_counts[item]) <= error * total


def test_frequent_bigrams_are_within_error_bounds(spark, data_dir):
    words_sql = with_ctes(
        f"SELECT {word_list_sql('text')} FROM latest_staged WHERE text IS NOT NULL"
    )
    exact_counts = Counter(
        " ".join(pair)
        for (words,) in collect_sql_rows(data_dir, words_sql)
        for pair in zip(words, words[1:])
    )
    estimates = rows_of(insights.approx_frequent_ngrams(spark, data_dir))
    assert_frequent_items(estimates, exact_counts, support=0.0005, error=0.0001)


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "string(if(id % 4 = 0, bit_count(id), id)) AS word"
    )
    estimates = rows_of(
        sketches.find_frequent_items(df, "word", support=0.04, error=0.02)
    )
    assert estimates
    assert_frequent_items(
        estimates, Counter(word for (word,) in rows_of(df)), 0.04, 0.02
    )


def test_empty_input_has_no_frequent_items(spark):
    assert sketches.find_frequent_items(
        spark.range(9).filter("id < 0"), "id", 0.04, 0.02
    ).isEmpty()


def test_feature_cut_points_are_quantiles(spark, data_dir):
    features = run_sql(data_dir, text_sql.ALL_FEATURES).drop_null()
    cut_points = rows_of(text.approx_feature_quantiles(spark, data_dir))
    assert [c[:2] for c in cut_points] == [
        (f, n) for f in sorted(schemas.FEATURES) for n in range(1, 32)
    ]
    for feature, cut_no, value in cut_points:
        assert_is_quantile(value, cut_no / 32, sorted(features[feature].to_pylist()))


def test_arrival_lag_quantiles_are_within_tolerance(spark, data_dir):
    lags_sql = with_ctes("""SELECT date_id, floor(epoch(landed_at) - epoch(utc))::BIGINT
                         FROM dated_staged WHERE utc IS NOT NULL""")
    lags_by_date = defaultdict(list)
    for date_id, lag in collect_sql_rows(data_dir, lags_sql):
        lags_by_date[date_id].append(lag)
    daily_stats = rows_of(insights.approx_arrival_lag(spark, data_dir))
    assert [row[:3] for row in daily_stats] == [
        (d, len(lags), lags[-1]) for d, lags in lags_by_date.items()
    ]
    for date_id, _, _, *quantiles in daily_stats:
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_is_quantile(value, probability, lags_by_date[date_id])
