"""Tests that every deterministic plan matches its reference SQL query."""

import pytest

from postlens.plans import (
    ingest,
    ingest_sql,
    insights,
    insights_sql,
    live,
    live_sql,
    scoring,
    scoring_sql,
    search,
    search_sql,
    text,
    text_sql,
    training,
    training_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_PLAN = {
    ingest.filter_posts: ingest_sql.ON_TOPIC_POSTS,
    ingest.scrub_line_breaks: ingest_sql.SCRUBBED_LINES,
    ingest.recover_payloads: ingest_sql.EXTRACTED_PAYLOADS,
    ingest.extract_scoring_fields: ingest_sql.SCORING_FIELDS,
    ingest.topic_health: ingest_sql.PARTITION_HEALTH,
    ingest.archive_raw: ingest_sql.ARCHIVED_LINES,
    ingest.scan_posts: ingest_sql.PARSED_POSTS,
    ingest.add_local_time_keys: ingest_sql.LOCAL_TIME_KEYS,
    warehouse.load_fact_table: warehouse_sql.FACT_ROWS,
    warehouse.append_fact: warehouse_sql.PARTITION_GROWTH,
    warehouse.query_warehouse: warehouse_sql.HOURLY_ACTIVITY,
    warehouse.load_warehouse: warehouse_sql.LOADED_DAYS,
    warehouse.dedupe_fact: warehouse_sql.DEDUPED_POSTS,
    warehouse.backfill_missing_posts: warehouse_sql.BACKFILLED_DAYS,
    warehouse.apply_delete_notices: warehouse_sql.DAYS_AFTER_DELETIONS,
    warehouse.reconcile_collections: warehouse_sql.RECONCILED_DAYS,
    text.load_lexicon: text_sql.LEXICON_TERMS,
    text.clean_text: text_sql.CLEANED_TEXTS,
    text.ngram_counts: text_sql.NGRAM_COUNTS,
    text.char_profile: text_sql.CHARACTER_CLASSES,
    text.lexicon_polarity: text_sql.POLARITY_PER_LEXICON,
    text.lexicon_mean: text_sql.MEAN_PER_LEXICON,
    text.language_features: text_sql.LANGUAGE_FEATURES,
    text.social_counts: text_sql.SOCIAL_COUNTS,
    text.emoticon_counts: text_sql.EMOTICON_COUNTS,
    text.featurize: text_sql.ALL_FEATURES,
    text.feature_drift: text_sql.FEATURE_DRIFT,
    text.lexicon_usage: text_sql.LEXICON_USAGE,
    training.read_labeled_text: training_sql.LABELLED_LINES,
    training.prepare_training_set: training_sql.TRAINING_ROWS,
    training.feature_libsvm: training_sql.LABELLED_VECTORS,
    scoring.score_with_saved_model: scoring_sql.VOTES_PER_STAGED_POST,
    scoring.class_probabilities: scoring_sql.CLASS_PROBABILITIES,
    scoring.neutral_band: scoring_sql.MOODS,
    scoring.tune_neutral_band: scoring_sql.NEUTRAL_BAND_TRADEOFF,
    scoring.evaluate: scoring_sql.ERRORS_PER_LANGUAGE,
    scoring.forest_nodes: scoring_sql.NODE_VISIT_COUNTS,
    scoring.rescore_after_lexicon_change: scoring_sql.RESCORED_POSTS,
    scoring.build_sentiment_docs: scoring_sql.SENTIMENT_DOCUMENTS,
    search.build_search_docs: search_sql.SEARCH_DOCUMENTS,
    search.validate_docs: search_sql.DOCUMENT_VALIDATION_RESULTS,
    search.upsert_docs: search_sql.LIVE_DOCUMENTS,
    search.load_search_index: search_sql.MERGED_COLLECTION,
    search.build_postings: search_sql.POSTINGS,
    search.search_stored_index: search_sql.ALL_HITS,
    search.search_terms: search_sql.TERM_HITS,
    search.search_phrases: search_sql.PHRASE_HITS,
    search.search_ranked: search_sql.RANKED_HITS,
    search.search_range: search_sql.FIRST_PAGES,
    search.facet_counts: search_sql.TOP_FACET_VALUES,
    search.search_dashboard: search_sql.HIT_FACETS,
    search.search_sentiment_docs: search_sql.DAILY_TOPIC_SENTIMENT,
    search.browse_sentiment_collection: search_sql.SENTIMENT_DASHBOARD,
    insights.hourly_polarity: insights_sql.HOURLY_POLARITY,
    insights.hashtag_sentiment: insights_sql.HASHTAG_SENTIMENT,
    insights.place_sentiment: insights_sql.PLACE_SENTIMENT,
    insights.reply_sentiment_trend: insights_sql.REPLY_SENTIMENT,
    insights.author_profiles: insights_sql.AUTHOR_PROFILES,
    insights.trending_hashtags: insights_sql.TRENDING_HASHTAGS,
    insights.hashtag_pairs: insights_sql.HASHTAG_PAIRS,
    insights.mention_influence: insights_sql.ACCOUNT_INFLUENCE,
    insights.mention_communities: insights_sql.ACCOUNT_COMMUNITIES,
    live.score_stream: scoring_sql.SENTIMENT_DOCUMENTS,
    live.stream_hourly_sentiment: live_sql.HOURLY_SENTIMENT,
    live.stream_enrich_sentiment: live_sql.ENRICHED_SENTIMENT,
    live.stream_hashtag_windows: live_sql.HASHTAG_WINDOWS,
    live.stream_author_bursts: live_sql.AUTHOR_BURSTS,
    live.stream_postings_update: live_sql.TERM_TOTALS,
    live.stream_search_alerts: live_sql.SEARCH_ALERTS,
}


@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, data_dir, plan):
    assert_matches_sql(plan(spark, data_dir), data_dir, REFERENCE_SQL_BY_PLAN[plan])
