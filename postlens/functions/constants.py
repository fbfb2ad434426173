"""Small lookup tables embedded in the query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: list, element_type: str) -> Column:
    """Encode a list as a single literal. ``F.lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"ARRAY<{element_type}>")
