"""Column expressions shared by the batch and streaming jobs.

Every function here maps Columns to a Column and runs as a built-in Spark
expression, so it stays inside whole-stage code generation and works the
same on a static or a streaming DataFrame.
"""

from pitchwire.functions.labels import (
    batch_boolean,
    batch_boolean_ok,
    bracketed_team,
    city_of,
    event_time,
    format_time,
    in_cities,
    is_verified,
    loose_team,
    verified_flag,
)
from pitchwire.functions.taglists import format_team_tags, parse_tag_list, team_tags

__all__ = [
    "batch_boolean",
    "batch_boolean_ok",
    "bracketed_team",
    "city_of",
    "event_time",
    "format_team_tags",
    "format_time",
    "in_cities",
    "is_verified",
    "loose_team",
    "parse_tag_list",
    "team_tags",
    "verified_flag",
]
