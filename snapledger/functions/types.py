"""Column expressions over declared database type text.

The catalogue reports each column's type as database type text, such as
``character varying(9)``, ``numeric(5,2)``, ``text[]`` or
``geometry(MultiLineString,4326)``.  These expressions turn that text into a
JSON Schema fragment, a coarse JSON type, a GeoJSON type name or a type family,
all as built-in Spark expressions evaluated inside whole-stage code
generation.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten GeoJSON type names.
GEOJSON_TYPES = ["Point", "LineString", "Polygon", "MultiPoint", "MultiLineString",
                 "MultiPolygon", "Geometry", "GeometryCollection", "Feature",
                 "FeatureCollection"]

# The JSON type list used for types without a closer JSON equivalent.
ANY_TYPE = ["string", "number", "integer", "object", "array", "boolean", "null"]

# Integer type names with their value ranges.
INTEGER_RANGES = [
    ("smallint", -32768, 32767),
    ("integer", -2147483648, 2147483647),
    ("bigint", -9223372036854775808, 9223372036854775807),
    ("smallserial", 1, 32767),
    ("serial", 1, 2147483647),
    ("bigserial", 1, 9223372036854775807),
]

NUMBER_PREFIXES = ["double precision", "numeric", "real"]
DATE_TIME_TYPES = ["date", "timestamp without time zone", "timestamp with time zone"]
JSON_PREFIXES = ["json", "jsonb"]


def geometry_pattern(name: str) -> str:
    """Regex a whole type text must match to be a geometry column of type ``name``."""
    return r"(?s)^.*geometry\(" + name + r".*\)\z"


def geojson_type(type_text: Column) -> Column:
    """The longest GeoJSON type name whose geometry pattern the type text matches."""
    expr = None
    for name in sorted(GEOJSON_TYPES, key=len, reverse=True):
        cond = type_text.rlike(geometry_pattern(name))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _json(value) -> Column:
    return F.lit(json.dumps(value, separators=(",", ":")))


def _quoted(text: Column) -> Column:
    """A string column as a JSON string literal."""
    return F.to_json(F.array(text)).substr(F.lit(2), F.length(F.to_json(F.array(text))) - 2)


def _object(*members: Column) -> Column:
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _member(key: str, value: Column) -> Column:
    return F.concat(F.lit(json.dumps(key) + ":"), value)


def scalar_json_type(type_text: Column, base: Column, geometry_document: Column) -> Column:
    """JSON Schema fragment of a type (first matching rule wins).

    The rules match the whole type text, so an array type only meets the
    prefix rules (``boolean[]`` is no ``boolean``); ``base`` is the text
    without a trailing ``[]``, used in the comment.
    """
    comment = _member("$comment", _quoted(base))
    any_type = _member("type", _json(ANY_TYPE))
    digits = F.regexp_substr(type_text, F.lit(r"\d+"))
    rules = F.when(geometry_document.isNotNull(), geometry_document)
    rules = rules.when(type_text == "boolean", _object(_member("type", _json("boolean"))))
    rules = rules.when(type_text.startswith('"char"'), _object(
        _member("type", _json("string")), _member("minLength", F.lit("1")),
        _member("maxLength", F.lit("1"))))
    rules = rules.when(type_text.startswith("character("), _object(
        _member("type", _json("string")), _member("minLength", digits),
        _member("maxLength", digits), comment))
    rules = rules.when(type_text.startswith("character varying("), _object(
        _member("type", _json("string")), _member("minLength", F.lit("0")),
        _member("maxLength", digits), comment))
    is_text = type_text.startswith("character varying") | type_text.startswith("text")
    rules = rules.when(is_text, _object(
        _member("type", _json("string")), _member("minLength", F.lit("0")), comment))
    for name, low, high in INTEGER_RANGES:
        rules = rules.when(type_text.startswith(name), _object(
            _member("type", _json("integer")), _member("minimum", F.lit(str(low))),
            _member("maximum", F.lit(str(high))), comment))
    is_number = F.lit(False)
    for prefix in NUMBER_PREFIXES:
        is_number = is_number | type_text.startswith(prefix)
    rules = rules.when(is_number, _object(_member("type", _json("number")), comment))
    is_json = F.lit(False)
    for prefix in JSON_PREFIXES:
        is_json = is_json | type_text.startswith(prefix)
    rules = rules.when(is_json, _object(any_type, comment))
    rules = rules.when(type_text.isin(*DATE_TIME_TYPES), _object(
        _member("type", _json("string")), _member("format", _json("date-time")),
        _member("description", _quoted(type_text))))
    return rules.otherwise(_object(any_type, comment))


def json_type(type_text: Column, geometry_document: Column) -> Column:
    """JSON Schema fragment (as JSON text) of a declared type.

    ``geometry_document`` is the GeoJSON schema document of the column's
    geometry type, or null.  A type ending in ``[]`` is wrapped once as an
    array whose items are the fragment of the element type.
    """
    is_array = type_text.endswith("[]")
    base = F.when(is_array, type_text.substr(F.lit(1), F.length(type_text) - 2)).otherwise(
        type_text)
    inner = scalar_json_type(type_text, base, geometry_document)
    wrapped = _object(_member("type", _json("array")), _member("items", inner),
                      _member("$comment", _quoted(type_text)))
    return F.when(is_array, wrapped).otherwise(inner)


def simplified_type(type_text: Column, geometry_name: Column) -> Column:
    """Coarse JSON type of a declared type (null for the generic Geometry)."""
    def starts(*prefixes: str) -> Column:
        return _any(type_text.startswith(p) for p in prefixes)

    return (
        F.when(type_text.endswith("[]"), F.lit("array"))
        .when(geometry_name == "Geometry", F.lit(None).cast("string"))
        .when(geometry_name.isNotNull(), F.lit("object"))
        .when(type_text == "boolean", F.lit("boolean"))
        .when(starts('"char"', "character", "text"), F.lit("string"))
        .when(starts(*[name for name, _, _ in INTEGER_RANGES]), F.lit("integer"))
        .when(starts(*NUMBER_PREFIXES), F.lit("number"))
        .when(type_text.isin(*DATE_TIME_TYPES), F.lit("string"))
        .otherwise(F.lit("object"))
    )


def _any(conditions) -> Column:
    out = F.lit(False)
    for cond in conditions:
        out = out | cond
    return out


def type_family(type_text: Column) -> Column:
    """Family of a type text: integer, number, string, or the exact text itself."""
    return (
        F.when(type_text.isin(*[name for name, _, _ in INTEGER_RANGES]), F.lit("integer"))
        .when(type_text.isin("real", "double precision") | type_text.startswith("numeric"),
              F.lit("number"))
        .when((type_text == "text") | type_text.startswith("character")
              | (type_text == '"char"'), F.lit("string"))
        .otherwise(type_text)
    )


# Types that hold every value of the type before the colon.
WIDER_TYPES = {
    "smallint": ["integer", "bigint"],
    "integer": ["bigint"],
    "real": ["double precision"],
}
TEXT_LENGTH = r"^character(?: varying)?\((\d+)\)\z"
DIGITS = r"^numeric\((\d+)(?:,(\d+))?\)\z"


def is_wider(after: Column, before: Column) -> Column:
    """Whether type text ``after`` holds all values of ``before`` and more.

    Texts grow by length or lose their limit, numerics gain digits before or
    after the point and lose none.  Any other change is no widening.
    """
    def number(text: Column, pattern: str, group: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).cast("int"),
                          F.lit(0))

    simple = _any((before == name) & after.isin(*wider) for name, wider in WIDER_TYPES.items())
    longer = before.rlike(TEXT_LENGTH) & (
        after.isin("character varying", "text")
        | (after.rlike(TEXT_LENGTH)
           & (number(after, TEXT_LENGTH, 1) > number(before, TEXT_LENGTH, 1))))
    scale = number(after, DIGITS, 2) - number(before, DIGITS, 2)
    whole = number(after, DIGITS, 1) - number(before, DIGITS, 1) - scale
    more_digits = before.rlike(DIGITS) & (
        (after == "numeric")
        | (after.rlike(DIGITS) & (scale >= 0) & (whole >= 0) & (scale + whole > 0)))
    return F.coalesce(simple | longer | more_digits, F.lit(False))
