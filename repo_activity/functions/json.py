"""JSON shape checks on text and on parsed ``VARIANT`` values.

Spark's JSON functions are forgiving: ``from_json`` turns absent keys, JSON
nulls, wrong shapes and broken text alike into NULL, and ``try_parse_json``
accepts text after the first value.  The feed rules need the differences,
so these helpers parse into a variant (which keeps an absent key apart from
a JSON null) and add the strictness checks the parser leaves out
(``is_single_json_value`` rejects text after the value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed and carriage return.
JSON_SPACE = " \t\n\r"

_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Casting a variant to a struct succeeds only for a JSON object, and only
# looks up one field name, so this is a constant-time object test.
_OBJECT_PROBE = "struct<`__object_probe`: int>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_json(text) -> Column:
    """Parse text to a VARIANT, or NULL unless the text is exactly one JSON value.

    White space around the value is allowed; anything else after it is not.
    """
    text = _col(text)
    return F.when(json_kind(text).isNotNull(), F.try_parse_json(text))


def is_single_json_value(text) -> Column:
    """True when ``text`` holds exactly one JSON value (white space around it).

    The parser stops after the first value and ignores what follows, so the
    text is parsed as the first element of an array whose second element is
    the text's own hash.  The hash turns up there only if the text is one
    whole value: a second value takes its place, a bracket that closes the
    array early leaves it out, and a trailing comma or text breaks the array.
    """
    text = _col(text)
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "long") == mark, F.lit(False))


def kind_of_trimmed(trimmed: Column, valid: Column) -> Column:
    """Kind of the JSON value in a text without outer white space, known to be ``valid`` or not."""
    first = F.substring(trimmed, 1, 1)
    last = F.substring(trimmed, -1, 1)
    return (
        F.when(~valid, F.lit(None).cast("string"))
        .when((first == "[") & (last == "]"), F.lit("array"))
        .when((first == "{") & (last == "}"), F.lit("object"))
        .when((first == '"') & (last == '"'), F.lit("string"))
        .when(trimmed.isin("true", "false"), F.lit("boolean"))
        .when(trimmed == "null", F.lit("null"))
        .when(trimmed.rlike(_NUMBER), F.lit("number"))
    )


def json_kind(text) -> Column:
    """Kind of the JSON value in ``text``: array, object, string, number,
    boolean or null; NULL when the text is NULL or not strict JSON."""
    return kind_of_trimmed(F.btrim(_col(text), F.lit(JSON_SPACE)), is_single_json_value(text))


def json_elements(text) -> Column:
    """The elements of a JSON array text as ``array<variant>``; NULL for any
    other text (never an error, whatever the body holds)."""
    return F.try_variant_get(F.try_parse_json(_col(text)), "$", "array<variant>")


def json_present(v, path: str) -> Column:
    """True when the key at ``path`` exists, even holding a JSON null."""
    return F.variant_get(_col(v), path, "variant").isNotNull()


def is_json_object(v) -> Column:
    """True when the variant is a JSON object (not null, array or scalar)."""
    v = _col(v)
    return F.try_variant_get(v, "$", _OBJECT_PROBE).isNotNull()


def is_json_string(v) -> Column:
    """True when the variant is a JSON string."""
    v = _col(v)
    return F.schema_of_variant(v) == "STRING"


def json_text(v, path: str) -> Column:
    """The value at ``path`` as text; NULL when absent or a JSON null."""
    return F.try_variant_get(_col(v), path, "string")
