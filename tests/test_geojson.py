"""GeoJSON MultiLineString validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapledger.functions.geojson import is_multilinestring, is_valid_geojson

# Made-up GeoJSON documents for the test; several are malformed on purpose.
LINE = "[[1.5,2],[3,4]]"
CASES = [
    ('{"type":"MultiLineString","coordinates":[' + LINE + "]}", True),
    ('{ "type" : "MultiLineString" ,\n "coordinates" : [ ] }', True),
    ('{"type":"MultiLineString","coordinates":[' + LINE + '],"bbox":[0,0,1,1]}', True),
    ('{"type":"MultiLineString","coordinates":[' + LINE + '],"extra":{"a":1}}', True),
    ('{"type":"MultiLineString","coordinates":[' + LINE + '],"bbox":[0,0,1]}', False),
    ('{"type":"MultiLineString","coordinates":[[[1,2]]]}', False),
    ('{"type":"MultiLineString","coordinates":[[["1",2],[3,4]]]}', False),
    ('{"type":"MultiLineString","coordinates":[[[null,2],[3,4]]]}', False),
    ('{"type":"MultiLineString","coordinates":[[[true,2],[3,4]]]}', False),
    ('{"type":"MultiLineString","coordinates":[[[1],[3,4]]]}', False),
    ('{"type":"LineString","coordinates":' + LINE + "}", False),
    ('{"type":"Feature","geometry":{"type":"MultiLineString","coordinates":[]},'
     '"properties":null}', False),
    ('{"type":"MultiLineString","coordinates":[' + LINE, False),
    ('{"type":"MultiLineString"}', False),
    ('[1,2]', False),
    ('{"type":7,"coordinates":[]}', False),
    (None, None),
]


@pytest.fixture(scope="module")
def results(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, g string")
    return {r.i: r.v for r in df.select("i", is_multilinestring(F.col("g")).alias("v")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_validation(results, i):
    assert results[i] is CASES[i][1]


# Made-up documents of the other GeoJSON types, valid and invalid, for the test.
OTHER_CASES = [
    ("Point", '{"type":"Point","coordinates":[1,2,3]}', True),
    ("Point", '{"type":"Point","coordinates":[1]}', False),
    ("LineString", '{"type":"LineString","coordinates":[[1,2],[3,4]]}', True),
    ("LineString", '{"type":"LineString","coordinates":[[1,2]]}', False),
    ("MultiPoint", '{"type":"MultiPoint","coordinates":[]}', True),
    ("Polygon", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}', True),
    ("Polygon", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,0]]]}', False),
    ("MultiPolygon", '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]]]}', True),
    ("Geometry", '{"type":"Point","coordinates":[1,2]}', True),
    ("Geometry", '{"type":"GeometryCollection","geometries":[]}', False),
    ("GeometryCollection",
     '{"type":"GeometryCollection","geometries":[{"type":"Point","coordinates":[1,2]}]}', True),
    ("GeometryCollection",
     '{"type":"GeometryCollection","geometries":[{"type":"GeometryCollection","geometries":[]}]}',
     False),
    ("Feature", '{"type":"Feature","properties":null,"geometry":null}', True),
    ("Feature", '{"type":"Feature","properties":{"a":1},"geometry":{"type":"Point",'
                '"coordinates":[1,2]},"id":"x"}', True),
    ("Feature", '{"type":"Feature","geometry":null}', False),
    ("Feature", '{"type":"Feature","properties":null,"geometry":null,"id":[1]}', False),
    ("FeatureCollection", '{"type":"FeatureCollection","features":[{"type":"Feature",'
                          '"properties":null,"geometry":null}]}', True),
    ("FeatureCollection", '{"type":"FeatureCollection","features":[{"type":"Point"}]}', False),
]


@pytest.mark.parametrize("geojson_type,text,expected", OTHER_CASES)
def test_other_types(spark, geojson_type, text, expected):
    from snapledger.functions.geojson import is_valid_geojson
    df = spark.createDataFrame([(text,)], "g string")
    assert df.select(is_valid_geojson(F.col("g"), geojson_type)).first()[0] is expected


@pytest.mark.parametrize("after", [" xyz", "}", "]", ' {"type":"Point"}', ", 1", ", null", "] [1"])
def test_text_after_the_document_is_invalid(spark, after):
    # Deliberately corrupted documents.
    text = '{"type":"Point","coordinates":[1,2]}'
    df = spark.createDataFrame([(text + after,), (f"\n {text} ",)], "t string")
    assert [r[0] for r in df.select(is_valid_geojson(F.col("t"), "Point")).collect()] == [
        False, True]
