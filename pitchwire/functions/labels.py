"""Tweet labels: verified tests, city, team mentions and event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tweet time text, UTC wall clock.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Characters that count as part of a word for the city patterns: letters of
# any script, decimal digits and the underscore. Written out instead of \b so
# the result does not depend on the JVM's word-boundary rules.
_WORD = r"[\p{L}\p{Nd}_]"
_START = rf"(?<!{_WORD})"
_END = rf"(?!{_WORD})"

# City patterns, matched against the lower-cased location: a whole-word
# "delhi", optionally preceded by "new" and any spaces, and a whole-word
# "mumbai".
DELHI_PATTERN = rf"{_START}(new\s*)?delhi{_END}"
MUMBAI_PATTERN = rf"{_START}mumbai{_END}"

# Cities in label order: the first that matches wins, so "Mumbai / Delhi"
# is a Delhi tweet.
CITIES = (("Delhi", DELHI_PATTERN), ("Mumbai", MUMBAI_PATTERN))

# Team names searched for in the hashtags text.
TEAMS = ("rcb", "csk")

# Words a relational database accepts as booleans, ignoring case and
# surrounding white space.
TRUE_WORDS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_WORDS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_verified(c: Column | str = "user_verified") -> Column:
    """The verified filter: value with leading/trailing spaces (U+0020 only)
    removed and lower-cased equals ``true``. NULL gives false."""
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit("true"), F.lit(False))


def verified_flag(c: Column | str = "user_verified") -> Column:
    """The flag the stream table stores: lower-cased, untrimmed value equals
    ``true``; so `` TRUE `` stores false. NULL gives false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def _bool_word(c: Column | str) -> Column:
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def batch_boolean(c: Column | str = "user_verified") -> Column:
    """The database's text-to-boolean coercion used by the batch tables.

    True and false words (see ``TRUE_WORDS``, ``FALSE_WORDS``) ignore case and
    surrounding white space; NULL, and any other word, give NULL. Use
    :func:`batch_boolean_ok` to tell the two NULLs apart.
    """
    w = _bool_word(c)
    return F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))


def batch_boolean_ok(c: Column | str = "user_verified") -> Column:
    """False only for a non-NULL value that is not a boolean word."""
    w = _bool_word(c)
    return _col(c).isNull() | w.isin(*TRUE_WORDS, *FALSE_WORDS)


def city_of(c: Column | str = "user_location", cities=CITIES) -> Column:
    """City label of a free-text location, or NULL; the first match wins.

    A missing location counts as empty and so has no city.
    """
    loc = F.lower(F.coalesce(_col(c), F.lit("")))
    expr = None
    for name, pattern in cities:
        cond = loc.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def in_cities(c: Column | str = "user_location", cities=CITIES) -> Column:
    """The location filter: the lower-cased location names any city."""
    pattern = "|".join(f"(?:{p})" for _, p in cities)
    return F.coalesce(F.lower(_col(c)).rlike(pattern), F.lit(False))


def loose_team(c: Column | str = "hashtags", teams=TEAMS) -> Column:
    """The batch team filter: a team name anywhere in the lower-cased text."""
    low = F.lower(_col(c))
    cond = None
    for t in teams:
        cond = low.contains(t) if cond is None else cond | low.contains(t)
    return F.coalesce(cond, F.lit(False))


def bracketed_team(c: Column | str = "hashtags", teams=TEAMS) -> Column:
    """The stream team filter: ``[``, later a team name, later ``]``, with no
    line break in between.

    From a line's first ``[`` the pattern goes to the first team name, then to
    the next ``]``, and never back, so long values take linear time.
    """
    names, end = "|".join(teams), r"\n\r\u0085\u2028\u2029"
    pattern = rf"(?:^|[{end}])[^\[{end}]*+\[(?:(?!{names})[^{end}])*+(?:{names})[^\]{end}]*+\]"
    return F.coalesce(F.lower(_col(c)).rlike(pattern), F.lit(False))


def event_time(c: Column | str = "date") -> Column:
    """Event time from text in exactly ``yyyy-MM-dd HH:mm:ss`` (UTC session).

    Anything else - other layouts, fractions, zones, padding, signed years,
    impossible dates - gives NULL rather than an error.
    """
    return F.when(_col(c).rlike(r"^[0-9][\s\S]{18}\z"), F.try_to_timestamp(_col(c), F.lit(TIME_FORMAT)))


def format_time(c: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_col(c), TIME_FORMAT)
