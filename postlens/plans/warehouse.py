"""Plans that load, query, maintain and reconcile the warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import documents, posts
from postlens.operators.relational import latest_per_key
from postlens.plans import common
from postlens.runtime import materialize, run_concurrently, scratch_folder, unique_name
from postlens.sources.inputs import read_table
from postlens.sources.table import Load
from postlens.warehouse import maintenance
from postlens.warehouse.archive import Archive
from postlens.warehouse.catalog import SqlFactTable
from postlens.warehouse.collections import search_docs
from postlens.warehouse.deletions import noticed_posts
from postlens.warehouse.fact import FactTable, fact_rows

# Incremental load plans split the staged posts into two loads at this landing time.
SECOND_LOAD_FROM = "2016-03-09 00:00:00Z"

HOURLY_ACTIVITY_QUERY = """
    SELECT date_id, hour_id,
           count(*) AS fact_rows,
           count(DISTINCT user_screen_name) AS authors,
           count(in_reply_to_screen_name) AS replies,
           count_if(size(entities_hashtags) > 0) AS tagged,
           sum(coalesce(retweet_count, 0)) AS retweets
    FROM IDENTIFIER(:fact)
    WHERE date_id BETWEEN 20160227 AND 20160312
    GROUP BY date_id, hour_id
"""


def _create_fact_table(spark: SparkSession) -> FactTable:
    return FactTable(spark, scratch_folder(spark, "fact"))


def _build_staged_fact_rows(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    staged_df = read_table(spark, data_dir, "staged_posts").filter(condition)
    return fact_rows(posts.prepare_staged_posts(staged_df))


def _build_incremental_loads(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, Load]]:
    conditions = [
        f"landed_at {op} TIMESTAMP_LTZ '{SECOND_LOAD_FROM}'" for op in ("<", ">=")
    ]
    return [
        (
            _build_staged_fact_rows(spark, data_dir, condition),
            Load(posts.STAGING_ORIGIN, load_no),
        )
        for load_no, condition in enumerate(conditions)
    ]


def load_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all staged rows into the partitioned fact table and return its 31 columns."""
    fact = _create_fact_table(spark)
    fact.load(_build_staged_fact_rows(spark, data_dir))
    return fact.read().drop(*schemas.LINEAGE)


def append_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two loads, retrying the second, and count rows per partition after each load."""
    fact = _create_fact_table(spark)
    first_load, second_load = _build_incremental_loads(spark, data_dir)
    fact.load(*first_load)
    after_first_df = fact.read().selectExpr(
        "month_id", "date_id", "NULL AS id", "1 AS loads"
    )
    fact.load(*second_load)
    fact.load(*second_load)
    after_second_df = fact.read().selectExpr("month_id", "date_id", "id", "2 AS loads")
    return (
        after_first_df.union(after_second_df)
        .groupBy("month_id", "date_id")
        .agg(
            F.expr("count_if(loads = 1) AS rows_after_first"),
            F.expr("count_if(loads = 2) AS rows_after_second"),
            F.expr("count(DISTINCT id) AS posts"),
        )
    )


def query_warehouse(
    spark: SparkSession, data_dir: str, question: str = HOURLY_ACTIVITY_QUERY
) -> DataFrame:
    """Run a SQL query on the fact table after each of two loads and return the second result.

    The query in ``question`` must reference the table as ``IDENTIFIER(:fact)``.
    """
    fact = _create_fact_table(spark)
    catalog_table = SqlFactTable(fact, database=unique_name("postlens"))

    def load_and_query(df: DataFrame, load_id: Load) -> DataFrame:
        fact.load(df, load_id)
        catalog_table.refresh()
        return spark.sql(question, args={"fact": catalog_table.name})

    first_load, second_load = _build_incremental_loads(spark, data_dir)
    materialize(load_and_query(*first_load), "earlier_answer")
    return load_and_query(*second_load)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into the warehouse and return daily fact and document counts."""
    warehouse = common.build_warehouse(spark, data_dir)
    facts = warehouse.fact.read().selectExpr(
        "date_id", "id", "true AS is_fact", "0L AS retweets"
    )
    docs = warehouse.documents.read().selectExpr(
        "int(date_id)", "NULL", "false", "retweet_count"
    )
    return (
        facts.union(docs)
        .groupBy("date_id")
        .agg(
            F.expr("count_if(is_fact) AS fact_rows"),
            F.expr("count(DISTINCT id) AS posts"),
            F.expr("count_if(NOT is_fact) AS documents"),
            F.expr("sum(retweets) AS doc_retweets"),
        )
    )


def dedupe_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a loaded fact table by post, reporting original row counts as ``copies``."""
    fact = _create_fact_table(spark)
    fact.load(_build_staged_fact_rows(spark, data_dir))
    counts_df = fact.read().groupBy("id").agg(F.expr("count(*) AS copies"))
    maintenance.deduplicate_posts(
        fact, maintenance.FactQuarantine(spark, scratch_folder(spark, "quarantine"))
    )
    deduplicated_df = fact.read().select("id", "date_id", "retweet_count", "text")
    return deduplicated_df.join(counts_df.hint("merge"), "id")


def backfill_missing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files, backfill missing posts from the topic and count inserts per day."""
    fact = _create_fact_table(spark)
    fact.load(
        fact_rows(posts.prepare_file_posts(common.read_finished_lines(spark, data_dir)))
    )
    archive = Archive(spark, scratch_folder(spark, "archive"))
    maintenance.backfill(fact, archive, read_table(spark, data_dir, "topic_messages"))
    return (
        fact.read()
        .withColumn("is_new", F.col("origin") == posts.RESTORED_ORIGIN)
        .groupBy("date_id")
        .agg(
            F.expr("count_if(NOT is_new) AS rows_before"),
            F.expr("count_if(is_new) AS inserted"),
            F.expr("count(*) AS rows_after"),
            F.expr(
                "coalesce(sum(retweet_count) FILTER (WHERE is_new), 0) AS inserted_retweets"
            ),
        )
    )


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletion notices to all three stores, replay the topic and report the deletions."""
    warehouse, sentiment = run_concurrently(
        spark,
        lambda: common.build_warehouse(spark, data_dir),
        lambda: common.score_topic_into_collection(spark, data_dir),
    )
    stores = {
        "fact": warehouse.fact,
        "search": warehouse.documents,
        "sentiment": sentiment,
    }

    def read_snapshots(is_final: bool) -> list[DataFrame]:
        return [
            store.read().selectExpr(
                f"'{name}' AS store",
                "bigint(date_id) AS date_id",
                f"{store.deleted.post_id} AS id",
                f"{is_final} AS is_final",
            )
            for name, store in stores.items()
        ]

    initial_snapshots = read_snapshots(is_final=False)
    deletes_df = noticed_posts(
        warehouse.archive.read(), read_table(spark, data_dir, "topic_messages")
    )
    run_concurrently(
        spark,
        *(partial(store.delete_posts, deletes_df) for store in (warehouse, sentiment)),
    )
    common.score_topic_into_collection(spark, data_dir, collection=sentiment)
    return (
        reduce(DataFrame.union, initial_snapshots + read_snapshots(is_final=True))
        .groupBy("store", "date_id", "id")
        .agg(
            F.expr("count_if(NOT is_final) AS earlier"),
            F.expr("count_if(is_final) AS later"),
        )
        .groupBy("store", "date_id")
        .agg(
            F.expr("sum(earlier) AS rows_before"),
            F.expr("sum(later) AS rows_after"),
            F.expr(
                "sort_array(collect_list(id) FILTER (WHERE later = 0)) AS removed_ids"
            ),
        )
    )


def reconcile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile documents from the landing files against posts from the topic, by day."""
    docs = search_docs(
        posts.prepare_file_posts(common.read_finished_lines(spark, data_dir))
    )
    latest_docs = latest_per_key(
        documents.filter_valid_docs(docs), ["id"], schemas.LINEAGE
    )
    return documents.reconcile(latest_docs, common.read_topic_posts(spark, data_dir))
