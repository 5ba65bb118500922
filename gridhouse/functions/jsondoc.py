"""JSON documents held as VARIANT: validity tests and text extraction.

A body is parsed once with ``try_parse_json`` (NULL when it is not JSON) and
fields are read with ``try_variant_get``; JSON numbers read as string give
their decimal text, and a type mismatch yields NULL instead of an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT_START = r"^\s*\{"
_ARRAY_START = r"^\s*\["


def parse(text: Column) -> Column:
    """The JSON value of the whole text; NULL if anything but white space follows it.

    ``try_parse_json`` stops after the first value. Text that is one value, and nothing else, stays valid
    both as an array's element and as an object's member.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(element.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


def is_object_text(text: Column, doc: Column) -> Column:
    """The text parsed and its top-level value is an object."""
    return F.coalesce(text.rlike(_OBJECT_START) & doc.isNotNull(), F.lit(False))


def is_array_text(text: Column, doc: Column) -> Column:
    return F.coalesce(text.rlike(_ARRAY_START) & doc.isNotNull(), F.lit(False))


def text_at(doc: Column, path: str) -> Column:
    """The value at ``path`` as text; NULL when absent, JSON null, or not a scalar."""
    return F.try_variant_get(doc, path, "string")


def text_or_empty(doc: Column, path: str) -> Column:
    return F.coalesce(text_at(doc, path), F.lit(""))


def value_at(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def non_empty_text(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a non-empty JSON string, else NULL."""
    v = value_at(doc, path)
    s = F.try_variant_get(v, "$", "string")
    return F.when((F.schema_of_variant(v) == "STRING") & (s != ""), s)


def is_truthy(v: Column) -> Column:
    """Truthiness of a JSON value: absent, null, '', 0 and false are false; '0' is true."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    as_number = F.try_variant_get(v, "$", "double")
    falsy = (
        v.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (as_text == ""))
        | ((kind != "STRING") & (as_number == 0))
        | ((kind == "BOOLEAN") & (as_text == "false"))
    )
    return ~F.coalesce(falsy, F.lit(False))
