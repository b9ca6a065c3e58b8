"""Table descriptions: JSON Schema documents and simplified column lists."""

from __future__ import annotations

import json

from snapledger.plans import describe_jobs

DDL = ("table_schema string, table_name string, column_name string, column_type string, "
       "column_not_null boolean, column_number smallint")


def typed(spark):
    columns = spark.createDataFrame([
        ("s", "t", "z", "integer", True, 1),
        ("s", "t", "a", "text", True, 3),
        ("s", "t", "g", "geometry(Geometry,4326)", False, 2),
        ("s", "u", "x", "boolean[]", False, 1),
    ], DDL)
    files = spark.createDataFrame([("p1", "s", "t"), ("p2", "s", "u")],
                                  "path string, table_schema string, table_name string")
    return describe_jobs.typed_columns(columns, files)


def test_required_sorted_and_null_without_not_null_columns(spark):
    docs = {r.table_name: json.loads(r.json_schema)
            for r in describe_jobs.json_schemas(typed(spark)).collect()}
    assert docs["t"]["required"] == ["a", "z"]
    assert list(docs["t"]["properties"]) == ["z", "g", "a"]
    assert docs["t"]["$schema"] == "http://json-schema.org/draft-07/schema#"
    assert docs["u"]["required"] is None
    omitted = {r.table_name: json.loads(r.json_schema)
               for r in describe_jobs.json_schemas(typed(spark), omit_null_required=True).collect()}
    assert "required" not in omitted["u"]


def test_simplified_keeps_column_order(spark):
    lists = {r.table_name: json.loads(r.simplified_schema)
             for r in describe_jobs.simplified_schemas(typed(spark)).collect()}
    assert lists["t"] == [{"name": "z", "type": "integer", "desc": None},
                          {"name": "g", "type": None, "desc": None},
                          {"name": "a", "type": "string", "desc": None}]
    assert lists["u"] == [{"name": "x", "type": "array", "desc": None}]
