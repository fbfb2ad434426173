"""Readers for the user-supplied labelled corpus (CSV) and lexicons (plain text)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.relational import evaluate_once
from postlens.sources.files import Folder
from postlens.sources.inputs import read_parquet
from postlens.sources.text_files import read_lines

HEADER = "id,sentiment,text"

_ITEM_ID = r'(?:\d{1,18}|"\d{1,18}")'
_LABEL = r'(?:[01]|"[01]")'
_TEXT = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD = rf"^{_ITEM_ID},{_LABEL},{_TEXT}(?=,|\z)"


def parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """Parse labelled CSV lines, adding ``status``, ``item_id``, ``sentiment`` and ``text``.

    The status is ``ok``, ``header`` or ``bad``; the other three are null unless it is ``ok``.
    Fields after the third are ignored. Spark's CSV reader is not used because it silently repairs
    unclosed and stray quotes, and malformed lines must not become training data.
    """
    record = F.regexp_extract("line", _RECORD, 0)
    return evaluate_once(lines, fields=F.split(record, ",", 3)).selectExpr(
        "* EXCEPT (fields)",
        f"""CASE WHEN size(fields) = 3 THEN 'ok'
                 WHEN line = '{HEADER}' THEN 'header'
                 ELSE 'bad' END AS status""",
        """try_cast(btrim(fields[0], '"') AS BIGINT) AS item_id""",
        """int(btrim(get(fields, 1), '"')) AS sentiment""",
        """if(startswith(get(fields, 2), '"'),
              replace(substr(fields[2], 2, length(fields[2]) - 2), '""', '"'),
              get(fields, 2)) AS text""",
    )


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lexicon lines from a folder of ``<lang>.txt`` files or from a Parquet table."""
    file_paths = [f"{path}/{name}" for name in Folder(spark, path).find("*.txt")]
    if not file_paths:
        return read_parquet(spark, path, schemas.LEXICON_LINE)
    lang = F.regexp_replace("file_name", r"\.txt\z", "")
    return read_lines(spark, *file_paths).select(lang.alias("lang"), "line_no", "line")
