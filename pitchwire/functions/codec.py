"""Message codec: topic values to tweet fields and back.

Raw topic values come from a producer that serialised table rows with
inferred types: counts arrive as JSON numbers (``165.0``), the verified flag
may be a JSON boolean, and a missing cell is the bare token ``NaN``. Decoding
turns every field back into text - numbers and booleans keep their JSON
text - and maps ``NaN`` to NULL, so batch and stream rows agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchwire.schema import TWEET_FIELDS

# The value is parsed as the first item of an array, ``[value, {"seal": hash}]``.
# It is one JSON object exactly if the second item is its own hash: a value
# that is cut off, or that closes the array or adds items, cannot hold it.
_SEALED = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in (*TWEET_FIELDS, "seal")]))
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Stands before numbers turned into strings, so that those inside a nested value
# can be told apart. It is no character, and no text may hold it.
_MARK = "\uffff"

# JSON tokens: a string, a number (with the colon, if it stands before one, as
# no key may), the word NaN, a run of other characters, or any character.
# Strings come first, so nothing inside them is taken for another token.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?:\s*+:)?"
_JSON_TOKEN = rf'"(?:[^"\\]++|\\[\s\S])*+"|{_NUMBER}|NaN|[^"0-9N-]++|[\s\S]'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: Column | str = "value") -> Column:
    """A binary value as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def plain_json(text: Column) -> Column:
    """JSON text with every bare number as a marked string of its exact text,
    so a parser into string fields keeps ``10000000.0`` as written, and with
    null for the bare word ``NaN``."""
    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 0)
    is_number = lambda t: t.rlike("^-?[0-9]") & ~t.endswith(":")
    plain = F.transform(tokens, lambda t: F.when(is_number(t), F.concat(F.lit(f'"{_MARK}'), t, F.lit('"'))).when(t == "NaN", F.lit("null")).otherwise(t))
    return F.array_join(plain, "")


def _seal(value: Column | str) -> Column:
    return F.xxhash64(_col(value)).cast("string")


def _sealed_json(value: Column | str) -> Column:
    return F.concat(F.lit("["), plain_json(_col(value).cast("string")), F.lit(',{"seal":"'), _seal(value), F.lit('"}]'))


def parse_value(value: Column | str = "value") -> Column:
    """The raw parse of a binary value; read it with
    :func:`fields_from_parse` and :func:`is_one_object`."""
    return F.from_json(_sealed_json(value), _SEALED, _OPTIONS)


def is_one_object(value: Column | str, parsed: Column | str) -> Column:
    """Whether a value is valid UTF-8 that holds exactly one JSON object."""
    parsed = _col(parsed)
    whole = F.get(parsed, 0).isNotNull() & (F.get(parsed, 1)["seal"] == _seal(value))
    return F.coalesce(F.is_valid_utf8(_col(value).cast("string")) & whole, F.lit(False))


def _unmarked(text: Column) -> Column:
    """A field as JSON text: a number, or a nested value with its numbers."""
    return F.when(text.contains(_MARK), F.regexp_replace(text, f'"?{_MARK}([-+.0-9eE]++)"?', "$1")).otherwise(text)


def fields_from_parse(value: Column | str, parsed: Column | str) -> list[Column]:
    """The 13 decoded tweet fields from a value and its :func:`parse_value`;
    all NULL unless the value is one JSON object."""
    good = is_one_object(value, parsed)
    return [F.when(good, _unmarked(F.get(_col(parsed), 0)[f])).alias(f) for f in TWEET_FIELDS]


def decode_fields(value: Column | str = "value") -> Column:
    """Struct of the 13 tweet fields decoded from a binary JSON value.

    A value that is not valid UTF-8 holding one JSON object gives a struct
    of NULLs (the record itself is kept).
    """
    return F.struct(*fields_from_parse(value, parse_value(value)))


def may_hold_true(value: Column | str = "value") -> Column:
    """Whether a field of a binary JSON value could be the word ``true``, in
    any case: a cheap test that spares most values a parse. It is false only
    where no field is; JSON can also write the letters as ``\\u00..`` escapes."""
    text = _col(value).cast("string")
    return F.lower(text).contains("true") | text.contains("\\u00")


def reject_reason(value: Column | str = "value") -> Column:
    """Why a value is not one JSON object, or NULL when it is one.

    ``empty`` (NULL or zero bytes), ``not_utf8``, ``not_object`` (valid JSON
    of another kind) or ``not_json`` (cut off, malformed or more than one
    value). Exactly the values that decode have no reason.
    """
    v = _col(value)
    # Only values that are not one object are parsed again, to see whether they
    # are JSON at all.
    item = F.try_variant_get(F.try_parse_json(_sealed_json(value)), "$[1].seal", "string")
    return (
        F.when(v.isNull() | (F.length(v) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit("not_utf8"))
        .when(~is_one_object(value, parse_value(value)), F.when(item == _seal(value), F.lit("not_object")).otherwise(F.lit("not_json")))
    )


def encode_json(*fields: str) -> Column:
    """One JSON object of the given string fields, NULL fields omitted."""
    names = fields or TWEET_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]))
