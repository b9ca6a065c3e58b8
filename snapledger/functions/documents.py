"""JSON text that must hold exactly one document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def only_document(text: Column) -> tuple[Column, Column]:
    """Whether ``text`` is one JSON document with nothing after it, and its value as a variant."""
    # The parser stops after the first value.  Text after it breaks the syntax once the
    # document stands inside an array and inside an object.
    inside_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside_object = F.try_parse_json(F.concat(F.lit('{"document":'), text, F.lit("}")))
    alone = (inside_object.isNotNull()
             & F.try_variant_get(inside_array, "$[1]", "variant").isNull())
    return alone, F.try_variant_get(inside_array, "$[0]", "variant")


def string_member(text: Column, key: str) -> Column:
    """The string under the top-level ``key`` of a JSON object; null if there is none."""
    alone, document = only_document(text)
    member = F.try_variant_get(document, f"$.{key}", "variant")
    return F.when(alone & (F.schema_of_variant(member) == "STRING"),
                  F.try_variant_get(document, f"$.{key}", "string"))
