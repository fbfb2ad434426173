"""Keyword and bounding box predicates for selecting the posts to track."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Box(NamedTuple):
    """An axis-aligned bounding box in degrees of longitude and latitude."""

    west: float
    south: float
    east: float
    north: float


# Default filters: keywords for Malaysia and the bounding box of Peninsular Malaysia.
KEYWORDS = ("malaysia", "msia")
TRACKED_AREA = Box(west=99.64, south=1.27, east=104.53, north=6.72)


def _json_array_pattern(element: str) -> str:
    return rf"\s*+\[(?:{element}(?:,{element})*+|\s*+)\]\s*+"


_NUMBER_PATTERN = r"\s*+-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\s*+"
_POINT_PATTERN = rf"\s*+\[{_NUMBER_PATTERN},{_NUMBER_PATTERN}\]\s*+"
_RINGS_PATTERN = rf"^{_json_array_pattern(_json_array_pattern(_POINT_PATTERN))}\z"


def contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether any keyword occurs as a whole word, ignoring ASCII case. Never null."""
    if not keywords:
        return F.lit(False)
    pattern = rf"(?i)(?<!\w)(?:{'|'.join(map(re.escape, keywords))})(?!\w)"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def parse_polygon_points(coordinates: Column) -> Column:
    """Flatten a JSON array of polygon rings to ``[longitude, latitude]`` pairs; null if invalid."""
    rings = F.from_json(coordinates, "ARRAY<ARRAY<ARRAY<DOUBLE>>>")
    return F.when(coordinates.rlike(_RINGS_PATTERN), F.flatten(rings))


def bbox_intersects(points: Column, area: Box) -> Column:
    """Check whether the bounding box of ``points`` overlaps or touches ``area``. Never null."""
    intersects = (
        F.exists(points, lambda point: point[0] >= area.west)
        & F.exists(points, lambda point: point[0] <= area.east)
        & F.exists(points, lambda point: point[1] >= area.south)
        & F.exists(points, lambda point: point[1] <= area.north)
    )
    return F.coalesce(intersects, F.lit(False))
