"""Hashtag lists: the exported ``hashtags`` text is a Python list literal.

The parser accepts exactly a list or tuple literal whose items are all
string literals, and decodes the items, with built-in expressions only:

1. one regular expression checks the whole shape (brackets, commas, quotes,
   a trailing comma, implicit concatenation of adjacent literals);
2. a second extracts the items in order (comments and continuation lines
   count as white space, as in Python);
3. each literal's escapes are split into tokens and decoded with a
   ``CASE`` per token (``\\xhh``, ``\\uhhhh``, ``\\Uhhhhhhhh`` and octal
   escapes become code points through a UTF-32 decode).

Named escapes (``\\N{...}``) are not accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchwire.functions.labels import TEAMS

# A valid escape in a non-raw literal.
_ESC = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4}|[^xuUN])"
_TSQ = rf"'''(?:[^'\\]++|{_ESC}|'(?!''))*+'''"
_TDQ = rf'"""(?:[^"\\]++|{_ESC}|"(?!""))*+"""'
_SQ = rf"'(?!'')(?:[^'\\\r\n]++|{_ESC})*+'"
_DQ = rf'"(?!"")(?:[^"\\\r\n]++|{_ESC})*+"'
_RSQ = r"[rR]'(?:[^'\\\r\n]++|\\[\s\S])*+'"
_RDQ = r'[rR]"(?:[^"\\\r\n]++|\\[\s\S])*+"'
# One string literal, with an optional u or r prefix.
STRING_LITERAL = rf"(?:[uU]?(?:{_TSQ}|{_TDQ}|{_SQ}|{_DQ})|{_RSQ}|{_RDQ})"
# White space between tokens, as Python allows it inside brackets: blanks,
# line breaks, form feeds, comments and backslash-newline continuations.
_COMMENT = r"#[^\r\n]*+"
_WS = rf"(?:[ \t\f\r\n]++|{_COMMENT}|\\\r?\n)*+"
# One item: adjacent literals are concatenated.
_ITEM = rf"{STRING_LITERAL}(?:{_WS}{STRING_LITERAL})*+"
_MORE = rf"(?:,{_WS}{_ITEM}{_WS})*+(?:,{_WS})?"
_LIST = rf"\[{_WS}(?:{_ITEM}{_WS}{_MORE})?\]"
_TUPLE = rf"\({_WS}(?:{_ITEM}{_WS},{_WS}(?:{_ITEM}{_WS}{_MORE})?)?\)"
# The whole value: one list or tuple of string literals.
STRING_LIST_PATTERN = rf"^{_WS}(?:{_LIST}|{_TUPLE}){_WS}$"
# Items in order; comments are matched too (as empty items) so that quotes
# inside them are never taken for literals.
_ITEMS_IN_ORDER = rf"{_COMMENT}|({_ITEM})"

# Escape tokens of a literal body: one escape, or a run without backslashes.
# An emoji may be written as two escapes, a surrogate pair.
_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_TOKEN = _PAIR + r"|\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|\r\n|[\s\S])|[^\\]++"

# Single-character escapes and what they stand for.
_SIMPLE_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\n": "\n",
    "\\t": "\t",
    "\\r": "\r",
    "\\a": "\x07",
    "\\b": "\x08",
    "\\f": "\x0c",
    "\\v": "\x0b",
    "\\\n": "",
    "\\\r\n": "",
    "\\\r": "",
}


def _code_point(hex_digits: Column) -> Column:
    return F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")


def _decode_token(t: Column) -> Column:
    expr = F.when(~t.startswith("\\"), t)
    for esc, ch in _SIMPLE_ESCAPES.items():
        expr = expr.when(t == F.lit(esc), F.lit(ch))
    body = F.substring(t, 3, 8)
    expr = expr.when(t.rlike(f"^{_PAIR}"), F.decode(F.unhex(F.concat(F.substring(t, 3, 4), F.substring(t, 9, 4))), "UTF-16BE"))
    expr = expr.when(t.rlike(r"^\\(?:u|U0000)[dD][89a-fA-F]"), F.lit("\ufffd"))
    expr = expr.when(t.rlike(r"^\\[xuU]"), _code_point(body))
    expr = expr.when(t.rlike(r"^\\[0-7]"), _code_point(F.conv(F.substring(t, 2, 3), 8, 16)))
    # Any other escape keeps its backslash, as Python does.
    return expr.otherwise(t)


def _decode_literal(lit: Column) -> Column:
    prefix = F.lower(F.regexp_extract(lit, r"^([uUrR]?)", 1))
    body = F.regexp_extract(lit, r"""^[uUrR]?('''|\"\"\"|.)([\s\S]*)\1$""", 2)
    decoded = F.array_join(F.transform(F.regexp_extract_all(body, F.lit(_TOKEN), 0), _decode_token), "")
    return F.when((prefix == "r") | ~body.contains("\\"), body).otherwise(decoded)


def _decode_item(item: Column) -> Column:
    parts = F.filter(F.regexp_extract_all(item, F.lit(rf"{_COMMENT}|({STRING_LITERAL})"), 1), lambda x: x != F.lit(""))
    return F.array_join(F.transform(parts, _decode_literal), "")


def parse_tag_list(c: Column | str = "hashtags") -> Column:
    """Items of a Python list/tuple literal of strings, or NULL if the text
    is anything else (NULL, empty, ``nan``, bare words, unquoted, ``None`` or
    numeric items, unclosed, trailing text, two lists)."""
    c = F.col(c) if isinstance(c, str) else c
    items = F.filter(F.regexp_extract_all(c, F.lit(_ITEMS_IN_ORDER), 1), lambda x: x != F.lit(""))
    return F.when(c.rlike(STRING_LIST_PATTERN), F.transform(items, _decode_item))


def team_tags(tags: Column | str, teams=TEAMS) -> Column:
    """Tags whose lower-case form contains a team name; order, case and
    duplicates kept. NULL when ``tags`` is NULL."""
    tags = F.col(tags) if isinstance(tags, str) else tags

    def keep(t: Column) -> Column:
        low = F.lower(t)
        cond = None
        for team in teams:
            cond = low.contains(team) if cond is None else cond | low.contains(team)
        return cond

    return F.filter(tags, keep)


def format_team_tags(tags: Column | str) -> Column:
    """``[A, B]`` with every single quote removed; NULL for an empty list."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    text = F.concat(F.lit("["), F.replace(F.array_join(tags, ", "), F.lit("'"), F.lit("")), F.lit("]"))
    return F.when(F.size(tags) > 0, text)
