"""JSON functions for archive responses and the articles inside them.

A response body is parsed once with ``from_json`` and a narrow schema that
keeps each element of ``response.docs`` as its own JSON text (non-ASCII
escapes decoded).  A body that is not a JSON object with an array at
``response.docs`` (HTML, a fault message, cut-off or empty text, NULL)
yields NULL rather than an error.  Each article is then read as a VARIANT so
fields can be type-checked: an ``_id`` counts only when it is a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = "array<struct<response: struct<docs: array<string>>>>"


def response_docs(body: Column) -> Column:
    """Array of article JSON texts, or NULL when the body is not a usable response."""
    # A parser stops at the end of the object it reads and accepts what follows.  Text that is both the only
    # element of an array and the only field of an object has nothing behind it.
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ENVELOPE_SCHEMA)
    alone = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}")))) == 1
    return F.when((F.size(whole) == 1) & alone, F.get(whole, F.lit(0)).getField("response").getField("docs"))


def is_good_response(body: Column) -> Column:
    """True when the body is a JSON object with an array at ``response.docs``."""
    return F.coalesce(response_docs(body).isNotNull(), F.lit(False))


def article_variant(doc: Column) -> Column:
    """Parse one article's JSON text into a VARIANT (NULL when it is not JSON)."""
    return F.try_parse_json(doc)


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def string_field(v: Column, path: str) -> Column:
    """Field as text when it is a JSON string, else NULL."""
    return F.when(_type_of(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def text_field(v: Column, path: str) -> Column:
    """Field cast to text (numbers become their digits); NULL when absent or null."""
    return F.try_variant_get(v, path, "string")


def long_field(v: Column, path: str) -> Column:
    """Field cast to a 64-bit integer; NULL when absent or not castable."""
    return F.try_variant_get(v, path, "bigint")


def raw_field_text(v: Column, path: str) -> Column:
    """Field as raw text: a string's own characters, other values as JSON, NULL when absent."""
    inner = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(inner)
    return (F.when(inner.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, path, "string"))
            .otherwise(F.to_json(inner)))


def canonical_json(doc: Column) -> Column:
    """JSON text with keys sorted, so equal parsed values give equal text."""
    v = article_variant(doc)
    return F.coalesce(F.to_json(v), doc)
