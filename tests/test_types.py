"""Declared type text to JSON Schema fragments, coarse types and GeoJSON names."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from snapledger.functions import geojson, types

ANY = ["string", "number", "integer", "object", "array", "boolean", "null"]
POINT = geojson.schema_document("Point")

CASES = [
    ("boolean", {"type": "boolean"}, "boolean", None),
    ('"char"', {"type": "string", "minLength": 1, "maxLength": 1}, "string", None),
    ("character(2)", {"type": "string", "minLength": 2, "maxLength": 2,
                      "$comment": "character(2)"}, "string", None),
    ("character varying(9)[]", {"type": "array", "items": {
        "type": "string", "minLength": 0, "maxLength": 9, "$comment": "character varying(9)"},
        "$comment": "character varying(9)[]"}, "array", None),
    ("character varying", {"type": "string", "minLength": 0,
                           "$comment": "character varying"}, "string", None),
    ("text", {"type": "string", "minLength": 0, "$comment": "text"}, "string", None),
    ("smallint", {"type": "integer", "minimum": -32768, "maximum": 32767,
                  "$comment": "smallint"}, "integer", None),
    ("bigserial", {"type": "integer", "minimum": 1, "maximum": 9223372036854775807,
                   "$comment": "bigserial"}, "integer", None),
    ("numeric(10,2)", {"type": "number", "$comment": "numeric(10,2)"}, "number", None),
    ("date", {"type": "string", "format": "date-time", "description": "date"}, "string", None),
    ("boolean[]", {"type": "array", "items": {"type": ANY, "$comment": "boolean"},
                   "$comment": "boolean[]"}, "array", None),
    ("timestamp(3) without time zone", {"type": ANY,
                                        "$comment": "timestamp(3) without time zone"},
     "object", None),
    ("jsonb", {"type": ANY, "$comment": "jsonb"}, "object", None),
    ("geometry(PointZ,4326)", POINT, "object", "Point"),
    ("public.geometry(Point,4326)", POINT, "object", "Point"),
    ("geometry(Geometry,4326)", geojson.schema_document("Geometry"), None, "Geometry"),
    ("geometry(GeometryCollection,4326)", geojson.schema_document("GeometryCollection"),
     "object", "GeometryCollection"),
    ("geometry", {"type": ANY, "$comment": "geometry"}, "object", None),
    ("geography(Point,4326)", {"type": ANY, "$comment": "geography(Point,4326)"}, "object", None),
    ("geometry(Point,4326)[]", {"type": "array", "items": {
        "type": ANY, "$comment": "geometry(Point,4326)"},
        "$comment": "geometry(Point,4326)[]"}, "array", None),
]


@pytest.fixture(scope="module")
def typed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "column_type string")
    geo = types.geojson_type(F.col("column_type"))
    out = df.select(
        "column_type", geo.alias("geojson_type"),
        types.json_type(F.col("column_type"), geojson.document_for(geo)).alias("json_type"),
        types.simplified_type(F.col("column_type"), geo).alias("simple_type"))
    return {r.column_type: r for r in out.collect()}


@pytest.mark.parametrize("type_text,fragment,simple,geo", CASES)
def test_type_rules(typed, type_text, fragment, simple, geo):
    row = typed[type_text]
    assert json.loads(row.json_type) == fragment
    assert row.simple_type == simple
    assert row.geojson_type == geo


def test_geojson_documents_are_consistent():
    docs = {name: json.loads(text) for name, text in geojson.schema_documents().items()}
    assert len(docs) == 10
    for name, doc in docs.items():
        assert doc["$id"] == f"https://geojson.org/schema/{name}.json"
        assert doc["title"] == f"GeoJSON {name}"
    assert "type" not in docs["Geometry"]
    assert len(docs["Geometry"]["oneOf"]) == 6
    nested = docs["Feature"]["properties"]["geometry"]["oneOf"]
    assert {"type": "null"} in nested and len(nested) == 8
    assert all("$schema" not in g for g in nested)


def test_type_families(spark):
    pairs = [("integer", "bigint", True), ("real", "numeric(5,2)", True),
             ("text", "character varying(9)", True), ("text", "integer", False),
             ("box2d", "box2d", True), ("text[]", "text", False)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    got = df.select((types.type_family(F.col("a")) == types.type_family(F.col("b"))).alias("x"),
                    "same").collect()
    assert all(r.x == r.same for r in got)
