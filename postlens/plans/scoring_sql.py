"""DuckDB SQL for the expected results of the scoring plans."""

from postlens.plans.common_sql import FEATURE_NAME_LIST, with_ctes

VOTES_PER_STAGED_POST = with_ctes(
    """SELECT arrival_no, votes AS positive_votes, class AS sentiment
       FROM staged_posts LEFT JOIN text_votes USING (text)""",
    texts="FROM staged_posts",
)

CLASS_PROBABILITIES = with_ctes(
    """SELECT item_id, (trees - votes) / trees AS p_negative, votes / trees AS p_positive,
              soft AS soft_positive
       FROM labelled_texts JOIN text_votes USING (text)""",
    texts="FROM labelled_texts",
)

MOODS = with_ctes(
    """SELECT id, (2 * votes - trees) / trees AS margin,
              CASE WHEN 5 * abs(2 * votes - trees) < trees THEN 'neutral'
                   WHEN class = 1 THEN 'positive' ELSE 'negative' END AS mood
       FROM latest_staged JOIN text_votes USING (text)""",
    texts="FROM latest_staged",
)

NEUTRAL_BAND_TRADEOFF = with_ctes(
    """SELECT neutral_margin, count(*) AS decided,
              count(*) / (SELECT count(*) FROM margins) AS decided_share,
              avg(is_right::INT) AS accuracy
       FROM (SELECT DISTINCT margin AS neutral_margin FROM margins)
       JOIN margins ON margin >= neutral_margin GROUP BY neutral_margin""",
    texts="FROM usable_examples",
    margins="""SELECT abs(2 * votes - trees) / trees AS margin, class = sentiment AS is_right
               FROM usable_examples JOIN text_votes USING (text)""",
)

ERRORS_PER_LANGUAGE = with_ctes(
    """SELECT lang, count(*) FILTER (class = sentiment) AS correct,
              count(*) FILTER (class <> sentiment) AS wrong,
              count(*) FILTER (class = 1 AND sentiment = 0) AS false_positives,
              count(*) FILTER (class = 0 AND sentiment = 1) AS false_negatives,
              avg((class <> sentiment)::INT) AS error_rate
       FROM usable_examples JOIN text_votes USING (text) GROUP BY ROLLUP (lang)""",
    texts="FROM usable_examples",
)

NODE_VISIT_COUNTS = with_ctes(
    f"""SELECT tree_no, node_no, translate(bin(node_no)[2:], '01', 'LR') AS route,
               if(is_leaf, NULL, {FEATURE_NAME_LIST}[feature_no + 1]) AS feature,
               if(is_leaf, NULL, threshold) AS threshold,
               if(is_leaf, node_class, NULL) AS leaf_class,
               coalesce(examples, 0) AS examples, coalesce(positives, 0) AS positives
        FROM model_nodes
        LEFT JOIN (SELECT tree_no, node_no, count(*) AS examples,
                          count(*) FILTER (sentiment = 1) AS positives
                   FROM usable_examples JOIN text_words USING (text)
                   JOIN node_visits USING (text_no) GROUP BY ALL) USING (tree_no, node_no)""",
    texts="FROM usable_examples",
)

_PREDICTIONS = "SELECT id, class FROM latest_staged JOIN text_votes USING (text)"
_BILINGUAL_PREDICTIONS = with_ctes(_PREDICTIONS, texts="FROM latest_staged")
_ENGLISH_PREDICTIONS = with_ctes(
    _PREDICTIONS,
    texts="FROM latest_staged",
    word_scores="""SELECT * FROM (SELECT text_no, unnest(words) AS term FROM text_words)
                   JOIN lexicon_terms USING (term) WHERE lang = 'en'""",
)

RESCORED_POSTS = f"""
    SELECT id, earlier.class AS old_sentiment, later.class AS sentiment,
           if(earlier.class = later.class, 1, 2) AS revision
    FROM ({_ENGLISH_PREDICTIONS}) earlier JOIN ({_BILINGUAL_PREDICTIONS}) later USING (id)"""

SENTIMENT_DOCUMENTS = with_ctes(
    "SELECT * FROM sentiment_docs", texts="FROM winning_messages"
)
