"""Tests for physical plan properties that affect performance on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from postlens.models.sentiment import SentimentModel
from postlens.operators import messages, posts, search
from postlens.operators.relational import (
    broadcast_if_small,
    join_with_skew_handling,
    salted_join,
)
from postlens.plans import common, insights, search_sql
from postlens.sources.inputs import read_table
from tests.support import assert_matches_sql, get_physical_plan, rows_of, settings


def test_scoring_avoids_shuffles_and_python_udfs(spark, sample_dir):
    texts_df = read_table(spark, sample_dir, "staged_posts").select("text")
    model = SentimentModel.from_tables(spark, sample_dir)
    plan = get_physical_plan(model.score(texts_df).filter("sentiment = 1"))
    assert not re.search("Exchange|Join|Python", plan)
    assert "ReadSchema: struct<text:string>" in plan
    assert plan.count("array_distinct") == plan.count("bit_count") == 1


def test_filters_do_not_duplicate_message_parsing(spark, sample_dir):
    extracted_df = messages.extract_scoring_fields(
        read_table(spark, sample_dir, "topic_messages")
    )
    plan = get_physical_plan(
        messages.select_valid_posts(extracted_df).filter("date_id > 0 AND text != ''")
    )
    assert plan.count("StructField(id,VariantType") == plan.count("gettimestamp") == 1


def test_posts_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        posts.get_latest_posts(read_table(spark, sample_dir, "staged_posts"), "text")
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_unused_nested_fields_are_pruned(spark, sample_dir):
    user_schema = "user:struct<screen_name:string,name:string,followers_count:int,location:string>>"
    assert f"created_at:string,{user_schema}" in get_physical_plan(
        insights.author_profiles(spark, sample_dir)
    )


def test_postings_are_built_without_a_shuffle(spark, sample_dir):
    postings_df = search.build_postings(read_table(spark, sample_dir, "index_updates"))
    assert "Exchange" not in get_physical_plan(postings_df)


def test_search_prunes_unused_columns(spark, sample_dir):
    searches_df = read_table(spark, sample_dir, "saved_searches").filter(
        "field_name = 'hashtags'"
    )
    hits_df = search.Searches(searches_df).match_docs(
        read_table(spark, sample_dir, "index_updates")
    )
    assert (
        "ReadSchema: struct<id:string,hashtags:string,date_id:bigint>"
        in get_physical_plan(hits_df)
    )


def test_searches_over_broadcast_limit_return_same_hits(spark, awkward_dir):
    searches = search.Searches(
        read_table(spark, awkward_dir, "saved_searches"), max_known_terms=2
    )
    assert searches.known_terms is None
    hits_df = searches.match_docs(common.read_live_docs(spark, awkward_dir))
    assert_matches_sql(
        hits_df.select("search_id", "id"), awkward_dir, search_sql.ALL_HITS
    )


def test_broadcast_if_small_respects_row_limit(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for size in (0, 10, 11):
            joined_df = spark.range(100).join(
                broadcast_if_small(spark.range(size), limit=10), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == (size == 10)
            assert joined_df.count() == size


def test_skewed_key_is_split_when_joined_with_its_aggregate(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 64,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = join_with_skew_handling(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        total_df = joined_df.agg(F.expr("sum(id * count)"))
        total_df.collect()
        assert "skew=true" in get_physical_plan(total_df)


def test_salting_spreads_identical_rows_across_partitions_without_aqe(spark):
    left_df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    right_df = spark.range(60_000).toDF("key")
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, no_aqe_conf | {"spark.sql.shuffle.partitions": 32}):
        partition_counts_df = (
            salted_join(left_df, right_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 60_000
    assert max(sizes) < 10_000


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("size", [0, 90])
def test_salted_join_matches_unsalted_join(spark, how, size):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    left_df = spark.range(size, numPartitions=5).selectExpr(key_expr, "id AS salt")
    right_df = spark.range(60).selectExpr(
        "int(nullif(id % 30, 7)) AS key", "id AS count"
    )
    joined_df = salted_join(left_df, right_df, "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert rows_of(joined_df) == rows_of(expected_df)
