"""DuckDB SQL for the expected results of the training plans that use no randomness."""

from postlens import schemas
from postlens.plans.common_sql import FEATURE_NAMES, with_ctes

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

LABELLED_LINES = f"""
    SELECT file_name, line_no,
           CASE WHEN line = 'id,sentiment,text' THEN 'header'
                WHEN regexp_full_match(fields[1], '[0-9]{{1,18}}') AND fields[2] IN ('0', '1')
                THEN 'ok' ELSE 'bad' END AS status,
           if(status = 'ok', fields[1], NULL)::BIGINT AS item_id,
           if(status = 'ok', fields[2], NULL)::INT AS sentiment,
           if(status = 'ok', fields[3], NULL) AS text
    FROM (SELECT *, list_transform([raw.a, raw.b, raw.c],
                        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
          FROM (SELECT *, regexp_extract(line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}(?:,|$)',
                                         ['a', 'b', 'c']) AS raw
                FROM corpus_lines))"""

_TRAINING_ROW_CASTS = ", ".join(
    f"{name}::{data_type} AS {name}" for name, data_type in schemas.TRAINING_ROW.items()
)

TRAINING_ROWS = with_ctes(
    f"SELECT {_TRAINING_ROW_CASTS} FROM texts JOIN text_features USING (text)",
    texts=LABELLED_LINES,
)

LABELLED_VECTORS = with_ctes(
    f"""SELECT sentiment::DOUBLE AS label, [{FEATURE_NAMES}]::DOUBLE[] AS features
        FROM texts JOIN text_features USING (text)""",
    texts="FROM usable_examples",
)
