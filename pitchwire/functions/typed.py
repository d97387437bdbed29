"""Raw text fields as typed values; text that does not fit gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchwire.functions.labels import event_time

# How each field that is more than text is read.
TIMES = ("user_created", "date")
NUMBERS = ("user_followers", "user_friends", "user_favourites")
FLAGS = ("user_verified", "is_retweet")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, decimals: bool = True) -> Column:
    """A bigint from digits 0-9, with ``decimals`` optionally followed by
    ``.0`` as producers with inferred types write whole numbers."""
    digits = F.regexp_extract(_col(c), r"\A([0-9]+)(?:\.0)?\z" if decimals else r"\A([0-9]+)\z", 1)
    return digits.try_cast("bigint")


def flag(c: Column | str) -> Column:
    """``true`` or ``false`` in any case, outer spaces (U+0020) aside."""
    word = F.lower(F.trim(_col(c)))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))


def typed(name: str) -> Column:
    """A tweet field in its own type: time, number, flag or text."""
    if name in TIMES:
        return event_time(name)
    if name in NUMBERS:
        return whole_number(name)
    return flag(name) if name in FLAGS else F.col(name)
