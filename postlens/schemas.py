"""Explicit schemas for all input and stored data. Schema inference is never used.

A schema is an ordered mapping from column name to SQL type, so ``df.select(*POST)`` selects its
columns and ``|`` merges two schemas.
"""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Render a schema as a DDL string for Spark's readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def struct(schema: Schema) -> str:
    """Render a schema as a struct type."""
    return f"STRUCT<{to_ddl(schema)}>"


def to_cast_exprs(schema: Schema) -> list[str]:
    """Return SQL expressions that cast each column in a schema to its declared type."""
    return [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]


def _prefix_columns(prefix: str, schema: Schema) -> Schema:
    return {f"{prefix}_{name}": dtype for name, dtype in schema.items()}


ENTITIES = {
    "urls": "ARRAY<STRUCT<expanded_url: STRING>>",
    "user_mentions": "ARRAY<STRUCT<screen_name: STRING, name: STRING>>",
    "hashtags": "ARRAY<STRUCT<text: STRING>>",
}

USER = {
    "screen_name": "STRING",
    "name": "STRING",
    "description": "STRING",
    "friends_count": "INT",
    "followers_count": "INT",
    "statuses_count": "INT",
    "verified": "BOOLEAN",
    "utc_offset": "INT",
    "time_zone": "STRING",
    "location": "STRING",
}

PLACE = {
    "full_name": "STRING",
    "name": "STRING",
    "country": "STRING",
    "country_code": "STRING",
    "place_type": "STRING",
}

BOUNDING_BOX = {"type": "STRING", "coordinates": "STRING"}

POST = {
    "id": "BIGINT",
    "created_at": "STRING",
    "source": "STRING",
    "favorited": "BOOLEAN",
    "retweet_count": "INT",
    "entities": struct(ENTITIES),
    "text": "STRING",
    "user": struct(USER),
    "place": struct(PLACE | {"bounding_box": struct(BOUNDING_BOX)}),
    "in_reply_to_screen_name": "STRING",
}

# A stored row's source (a file or feed) and its position in that source. Among duplicates of a
# post, the row with the greatest (origin, position) is the latest.
LINEAGE = {"origin": "STRING", "position": "BIGINT"}

FACT = {
    "id": "BIGINT",
    "created_at": "STRING",
    "tweet_timestamp": "TIMESTAMP_NTZ",
    "source": "STRING",
    "favorited": "BOOLEAN",
    "retweet_count": "INT",
    "entities_hashtags": ENTITIES["hashtags"],
    "entities_user_mentions": ENTITIES["user_mentions"],
    "entities_urls": ENTITIES["urls"],
    "text": "STRING",
    **_prefix_columns("user", USER),
    **_prefix_columns("place", PLACE),
    **_prefix_columns("place_bounding_box", BOUNDING_BOX),
    "in_reply_to_screen_name": "STRING",
    "hour_id": "INT",
    "month_id": "INT",
    "date_id": "INT",
}

SEARCH_DOCUMENT = {
    "id": "STRING",
    "created_at": "STRING",
    "source": "STRING",
    "favorited": "BOOLEAN",
    "retweet_count": "BIGINT",
    "hashtags": "STRING",
    "user_mentions_screen_name": "STRING",
    "user_mentions_name": "STRING",
    "text": "STRING",
    "user_screen_name": "STRING",
    "user_name": "STRING",
    "user_location": "STRING",
    "month_id": "BIGINT",
    "date_id": "BIGINT",
    "hour_id": "BIGINT",
}

SENTIMENT_DOCUMENT = {
    "id": "STRING",
    "created_at": "TIMESTAMP",
    "date_id": "BIGINT",
    "hour_id": "BIGINT",
    "text": "STRING",
    "sentiment": "INT",
}

# The model's input features, in vector order.
FEATURES = {
    "char_length": "DOUBLE",
    "letters": "DOUBLE",
    "numbers": "DOUBLE",
    "spaces": "DOUBLE",
    "questions": "DOUBLE",
    "exclamations": "DOUBLE",
    "others": "DOUBLE",
    "number_of_words": "DOUBLE",
    "positive_score": "DOUBLE",
    "negative_score": "DOUBLE",
    "hashtags": "INT",
    "name_mentions": "INT",
    "urls": "INT",
    "emoji_positive": "INT",
    "emoji_negative": "INT",
}

TRAINING_ROW = {"sentiment": "INT"} | FEATURES

# Sort key for messages containing the same post. The greatest value is the latest.
MESSAGE_ORDER = {
    "received_at": "TIMESTAMP",
    "topic_partition": "BIGINT",
    "msg_offset": "BIGINT",
}

MESSAGE = MESSAGE_ORDER | {"msg_key": "BINARY", "msg_value": "BINARY"}

STAGED_POST = {"arrival_no": "BIGINT", "landed_at": "TIMESTAMP"} | POST

FILE_LINE = {"file_name": "STRING", "line_no": "BIGINT", "line": "STRING"}

LANDING_LINE = FILE_LINE | {"modified_at": "TIMESTAMP"}

CORPUS_LINE = FILE_LINE | {"lang": "STRING"}

LEXICON_LINE = {"lang": "STRING", "line_no": "BIGINT", "line": "STRING"}

INDEX_UPDATE = {"doc_version": "BIGINT"} | SEARCH_DOCUMENT

LABELLED_TEXT = {
    "item_id": "BIGINT",
    "lang": "STRING",
    "sentiment": "INT",
    "text": "STRING",
}

# The root of a tree is node 1. Node n branches to 2n if the feature is at most the threshold, and
# to 2n + 1 otherwise.
FOREST_NODE = {
    "tree_no": "BIGINT",
    "node_no": "BIGINT",
    "is_leaf": "BOOLEAN",
    "feature_no": "INT",
    "threshold": "DOUBLE",
    "node_class": "INT",
    "positive_share": "DOUBLE",
}

SAVED_SEARCH = {
    "search_id": "BIGINT",
    "field_name": "STRING",
    "match_mode": "STRING",
    "query_text": "STRING",
    "from_date": "BIGINT",
    "until_date": "BIGINT",
}
