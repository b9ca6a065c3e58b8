"""GeoJSON: the ten JSON Schema documents and validation of geometry text.

The documents are generated from the GeoJSON shape rules rather than stored:

- a position is an array of at least 2 numbers, a ring at least 4 positions;
- every object requires ``type`` equal to its own name and allows a ``bbox``
  of at least 4 numbers; extra keys are allowed;
- ring closure, winding and coordinate ranges are not constrained.

Validation runs on Spark's variant type: the text is parsed once with
``try_parse_json`` and the rules are checked with ``variant_get``,
``schema_of_variant`` and higher-order array functions, all inside the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapledger.functions.documents import only_document

DRAFT_07 = "http://json-schema.org/draft-07/schema#"

NUMBER = {"type": "number"}
POSITION = {"type": "array", "minItems": 2, "items": NUMBER}
LINE = {"type": "array", "minItems": 2, "items": POSITION}
RING = {"type": "array", "minItems": 4, "items": POSITION}
BBOX = {"type": "array", "minItems": 4, "items": NUMBER}

# Coordinates of the six simple geometries.
COORDINATES = {
    "Point": POSITION,
    "LineString": LINE,
    "Polygon": {"type": "array", "items": RING},
    "MultiPoint": {"type": "array", "items": POSITION},
    "MultiLineString": {"type": "array", "items": LINE},
    "MultiPolygon": {"type": "array", "items": {"type": "array", "items": RING}},
}

SIMPLE_GEOMETRIES = ["Point", "LineString", "Polygon", "MultiPoint", "MultiLineString",
                     "MultiPolygon"]


def _object(name: str, required: list[str], properties: dict) -> dict:
    return {
        "title": f"GeoJSON {name}",
        "type": "object",
        "required": ["type", *required],
        "properties": {"type": {"type": "string", "enum": [name]}, **properties,
                       "bbox": BBOX},
    }


def _geometry(name: str) -> dict:
    return _object(name, ["coordinates"], {"coordinates": COORDINATES[name]})


def _collection() -> dict:
    return _object("GeometryCollection", ["geometries"], {
        "geometries": {"type": "array",
                       "items": {"oneOf": [_geometry(n) for n in SIMPLE_GEOMETRIES]}}})


def _feature() -> dict:
    geometry_choices = [{"type": "null"}, *[_geometry(n) for n in SIMPLE_GEOMETRIES],
                        _collection()]
    return _object("Feature", ["properties", "geometry"], {
        "id": {"oneOf": [{"type": "number"}, {"type": "string"}]},
        "properties": {"oneOf": [{"type": "null"}, {"type": "object"}]},
        "geometry": {"oneOf": geometry_choices},
    })


def schema_document(name: str) -> dict:
    """The top-level JSON Schema document of GeoJSON type ``name``."""
    if name in COORDINATES:
        body = _geometry(name)
    elif name == "Geometry":
        body = {"title": "GeoJSON Geometry",
                "oneOf": [_geometry(n) for n in SIMPLE_GEOMETRIES]}
    elif name == "GeometryCollection":
        body = _collection()
    elif name == "Feature":
        body = _feature()
    elif name == "FeatureCollection":
        body = _object("FeatureCollection", ["features"],
                       {"features": {"type": "array", "items": _feature()}})
    else:
        raise KeyError(name)
    return {"$schema": DRAFT_07, "$id": f"https://geojson.org/schema/{name}.json", **body}


def schema_documents() -> dict[str, str]:
    """The ten documents as compact JSON text, keyed by GeoJSON type name."""
    from snapledger.functions.types import GEOJSON_TYPES
    return {name: json.dumps(schema_document(name), separators=(",", ":"))
            for name in GEOJSON_TYPES}


def document_for(type_name: Column) -> Column:
    """The schema document of a GeoJSON type-name column (null for other names)."""
    docs = schema_documents()
    mapping = F.create_map(*[x for k, v in docs.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, type_name)


_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    cond = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        cond = cond | _kind(v).startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def _is_null(v: Column) -> Column:
    return _kind(v) == "VOID"


def _array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _all(v: Column, min_items: int, check) -> Column:
    """``v`` is an array of at least ``min_items`` items that all pass ``check``."""
    items = _array(v)
    return F.coalesce((F.size(items) >= min_items) & F.forall(items, check), F.lit(False))


def _position(v: Column) -> Column:
    return _all(v, 2, _is_number)


# Coordinate rules of the six simple geometries: a check of the coordinates value.
_COORDINATE_RULES = {
    "Point": _position,
    "LineString": lambda c: _all(c, 2, _position),
    "MultiPoint": lambda c: _all(c, 0, _position),
    "Polygon": lambda c: _all(c, 0, lambda ring: _all(ring, 4, _position)),
    "MultiLineString": lambda c: _all(c, 0, lambda line: _all(line, 2, _position)),
    "MultiPolygon": lambda c: _all(c, 0, lambda poly: _all(
        poly, 0, lambda ring: _all(ring, 4, _position))),
}


def _typed_object(v: Column, name: str) -> Column:
    """An object whose ``type`` is the string ``name`` and whose bbox, if any, is valid."""
    type_value = _field(v, "type")
    bbox = _field(v, "bbox")
    return (
        _kind(v).startswith("OBJECT")
        & (_kind(type_value) == "STRING")
        & (F.try_variant_get(v, "$.type", "string") == name)
        & (bbox.isNull() | _all(bbox, 4, _is_number))
    )


def _simple(v: Column, name: str) -> Column:
    coordinates = _field(v, "coordinates")
    return _typed_object(v, name) & coordinates.isNotNull() & _COORDINATE_RULES[name](coordinates)


def _valid_geometry(v: Column) -> Column:
    out = F.lit(False)
    for name in SIMPLE_GEOMETRIES:
        out = out | F.coalesce(_simple(v, name), F.lit(False))
    return out


def _valid_collection(v: Column) -> Column:
    geometries = _field(v, "geometries")
    return _typed_object(v, "GeometryCollection") & _all(geometries, 0, _valid_geometry)


def _valid_feature(v: Column) -> Column:
    properties = _field(v, "properties")
    geometry = _field(v, "geometry")
    feature_id = _field(v, "id")
    return (
        _typed_object(v, "Feature")
        & properties.isNotNull() & (_is_null(properties) | _kind(properties).startswith("OBJECT"))
        & geometry.isNotNull()
        & (_is_null(geometry) | _valid_geometry(geometry)
           | F.coalesce(_valid_collection(geometry), F.lit(False)))
        & (feature_id.isNull() | _is_number(feature_id) | (_kind(feature_id) == "STRING"))
    )


def _document_rule(v: Column, geojson_type: str) -> Column:
    if geojson_type in _COORDINATE_RULES:
        return _simple(v, geojson_type)
    if geojson_type == "Geometry":
        return _valid_geometry(v)
    if geojson_type == "GeometryCollection":
        return _valid_collection(v)
    if geojson_type == "Feature":
        return _valid_feature(v)
    if geojson_type == "FeatureCollection":
        features = _field(v, "features")
        return _typed_object(v, "FeatureCollection") & _all(features, 0, _valid_feature)
    raise KeyError(geojson_type)


def is_valid_geojson(text: Column, geojson_type: str) -> Column:
    """Whether GeoJSON text satisfies the schema of ``geojson_type``; null for null text.

    The text must hold one JSON document and nothing after it; malformed JSON
    is invalid.
    White space and extra keys do not matter; ring closure, winding and
    coordinate ranges are not checked.
    """
    alone, document = only_document(text)
    rule = alone & _document_rule(document, geojson_type)
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(rule, F.lit(False)))


def is_multilinestring(text: Column) -> Column:
    """Whether GeoJSON text is a valid MultiLineString; null for null text.

    Valid: a JSON object whose ``type`` is the string "MultiLineString" and
    whose ``coordinates`` is an array (possibly empty) of lines, each an array
    of at least 2 positions of at least 2 numbers; a ``bbox``, if present, is
    an array of at least 4 numbers.
    """
    return is_valid_geojson(text, "MultiLineString")


# How deep the positions of a simple geometry lie in its coordinates.
_POSITION_DEPTH = {"Point": 0, "LineString": 1, "MultiPoint": 1, "Polygon": 2,
                   "MultiLineString": 2, "MultiPolygon": 3}


def positions(text: Column, geojson_type: str) -> Column:
    """Every position of a valid simple geometry, each an array of its numbers."""
    depth = _POSITION_DEPTH[geojson_type]
    nested = F.try_variant_get(F.try_parse_json(text), "$.coordinates",
                               "array<" * (depth + 1) + "double" + ">" * (depth + 1))
    if depth == 0:
        return F.array(nested)
    for _ in range(depth - 1):
        nested = F.flatten(nested)
    return nested


def bounding_box(positions: Column) -> Column:
    """(min_x, min_y, max_x, max_y) of positions; their first two numbers count.

    All four are null when there is no position.
    """
    x = F.transform(positions, lambda p: F.get(p, F.lit(0)))
    y = F.transform(positions, lambda p: F.get(p, F.lit(1)))
    return F.struct(F.array_min(x).alias("min_x"), F.array_min(y).alias("min_y"),
                    F.array_max(x).alias("max_x"), F.array_max(y).alias("max_y"))
