"""DuckDB SQL for the expected results of the text plans."""

from postlens import schemas
from postlens.plans.common_sql import (
    FEATURE_NAME_LIST,
    FEATURE_NAMES,
    clean_text_sql,
    with_ctes,
    word_list_sql,
)


def _staged_features_sql(schema: schemas.Schema) -> str:
    select_list = ", ".join(
        f"{name}::{data_type} AS {name}" for name, data_type in schema.items()
    )
    return with_ctes(
        f"SELECT arrival_no, {select_list} FROM staged_posts LEFT JOIN text_features USING (text)",
        texts="FROM staged_posts",
    )


def _staged_counts_sql(*column_names: str) -> str:
    return _staged_features_sql(dict.fromkeys(column_names, "INT"))


def _per_lexicon_sql(agg_exprs: str) -> str:
    return with_ctes(
        f"""
        SELECT item_id, lexicon, {agg_exprs}
        FROM (SELECT item_id, text, unnest(['en', 'ms']) AS lexicon FROM labelled_texts)
        LEFT JOIN text_words w USING (text)
        LEFT JOIN word_scores s ON s.text_no = w.text_no AND lang = lexicon AND score <> 0
        GROUP BY item_id, lexicon, text""",
        texts="FROM labelled_texts",
    )


LEXICON_TERMS = with_ctes("SELECT * FROM lexicon_terms")

CLEANED_TEXTS = (
    f"SELECT arrival_no, {clean_text_sql('text')} AS cleaned FROM staged_posts"
)

NGRAM_COUNTS = f"""
    SELECT item_id, n, list_aggregate(words[i + 1:i + n], 'string_agg', ' ') AS gram,
           count(*) AS occurrences
    FROM (SELECT *, unnest(range(len(words) - n + 1)) AS i
          FROM (SELECT item_id, {word_list_sql("text")} AS words, unnest([1, 2]) AS n
                FROM labelled_texts))
    GROUP BY ALL"""

CHARACTER_CLASSES = _staged_counts_sql(
    "char_length", "letters", "numbers", "spaces", "questions", "exclamations", "others"
)

SOCIAL_COUNTS = _staged_counts_sql("hashtags", "name_mentions", "urls")

EMOTICON_COUNTS = _staged_counts_sql("emoji_positive", "emoji_negative")

LANGUAGE_FEATURES = _staged_features_sql(
    {"number_of_words": "INT", "positive_score": "BIGINT", "negative_score": "BIGINT"}
)

ALL_FEATURES = _staged_features_sql(schemas.FEATURES)

POLARITY_PER_LEXICON = _per_lexicon_sql(
    """
    if(text IS NULL, NULL, coalesce(sum(score) FILTER (score > 0), 0))::BIGINT AS positive_score,
    if(text IS NULL, NULL, coalesce(sum(score) FILTER (score < 0), 0))::BIGINT AS negative_score"""
)

MEAN_PER_LEXICON = _per_lexicon_sql(
    "if(text IS NULL, NULL, count(score))::INT AS matched, avg(score) AS mean_score"
)

FEATURE_DRIFT = with_ctes(
    f"""
    SELECT feature,
           avg(v) FILTER (is_train) AS train_mean, stddev_pop(v) FILTER (is_train) AS train_std,
           avg(v) FILTER (NOT is_train) AS live_mean,
           stddev_pop(v) FILTER (NOT is_train) AS live_std, max(abs(gap)) AS max_gap
    FROM (SELECT unnest({FEATURE_NAME_LIST}) AS feature) LEFT JOIN gaps USING (feature)
    GROUP BY feature""",
    texts="""SELECT text, true AS is_train FROM usable_examples
             UNION ALL SELECT text, false FROM latest_staged""",
    gaps=f"""
        SELECT *, sum(is_train::INT) OVER up_to / nullif(sum(is_train::INT) OVER whole, 0)
                  - sum(1 - is_train::INT) OVER up_to / nullif(sum(1 - is_train::INT) OVER whole, 0)
                  AS gap
        FROM (SELECT is_train, unnest({FEATURE_NAME_LIST}) AS feature,
                     unnest([{FEATURE_NAMES}]) AS v
              FROM texts JOIN text_features USING (text))
        WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)""",
)

LEXICON_USAGE = with_ctes(
    """
    SELECT *, CASE WHEN examples = 0 THEN 'unused'
                   WHEN score * (2 * positives - examples) = 0 THEN 'undecided'
                   WHEN score * (2 * positives - examples) > 0 THEN 'agrees'
                   ELSE 'disagrees' END AS verdict
    FROM (SELECT lang, term, score, count(sentiment) AS examples,
                 count(*) FILTER (sentiment = 1) AS positives
          FROM lexicon_terms
          LEFT JOIN (SELECT sentiment, unnest(words) AS term
                     FROM usable_examples JOIN text_words USING (text)) USING (term)
          GROUP BY ALL)""",
    texts="FROM usable_examples",
)
