"""Plain-Python statements of the tweet rules, used as test oracles."""

import ast
import datetime as dt
import json
import re
import warnings

import regex

_W = r"[\p{L}\p{Nd}_]"
_DELHI = regex.compile(rf"(?<!{_W})(new\s*)?delhi(?!{_W})")
_MUMBAI = regex.compile(rf"(?<!{_W})mumbai(?!{_W})")
_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
TRUE_WORDS = {"t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"}
FALSE_WORDS = {"f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"}


def city(loc):
    low = (loc or "").lower()
    if _DELHI.search(low):
        return "Delhi"
    if _MUMBAI.search(low):
        return "Mumbai"
    return None


def verified(v):
    return v is not None and v.strip(" ").lower() == "true"


def verified_flag(v):
    return v is not None and v.lower() == "true"


def batch_bool(v):
    """(value, ok)"""
    if v is None:
        return None, True
    w = v.strip(" \t\n\r\f\v").lower()
    if w in TRUE_WORDS:
        return True, True
    if w in FALSE_WORDS:
        return False, True
    return None, False


def loose(h):
    return h is not None and ("rcb" in h.lower() or "csk" in h.lower())


def bracketed(h):
    return h is not None and re.search(r"\[.*?(rcb|csk).*?\]", h.lower()) is not None


def event_time(d):
    if d is None or not _TIME.match(d):
        return None
    try:
        return dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def tags(h):
    if h is None:
        return None
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", SyntaxWarning)
            v = ast.literal_eval(h)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if isinstance(v, (list, tuple)) and all(isinstance(x, str) for x in v):
        return list(v)
    return None


def team_tags(h):
    t = tags(h)
    return None if t is None else [x for x in t if "rcb" in x.lower() or "csk" in x.lower()]


def decode(value):
    fields = ("user_name user_location user_description user_created user_followers user_friends "
              "user_favourites user_verified date text hashtags source is_retweet").split()
    obj = None
    if value is not None:
        try:
            obj = json.loads(bytes(value).decode("utf-8"), parse_float=str, parse_int=str, parse_constant=lambda c: None)
        except (UnicodeDecodeError, ValueError):
            obj = None
    if not isinstance(obj, dict):
        return dict.fromkeys(fields)
    out = {}
    for f in fields:
        v = obj.get(f)
        out[f] = ("true" if v else "false") if isinstance(v, bool) else v
    return out
