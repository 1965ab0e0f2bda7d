"""Typed access to JSON text columns.

Request bodies, event details and queue messages arrive as raw JSON text.
Validation rules must tell an absent field from an explicit ``null`` and a
JSON number from a numeric string, which ``from_json`` with a fixed schema
hides (it coerces ``"5"`` to a number and ``5`` to a string).  Parsing the
text once into a VARIANT keeps the JSON type of every value, so each rule is
a plain Column expression that stays inside whole-stage code generation.

``schema_of_variant`` names the JSON type of a value: ``BIGINT`` for an
integer literal, ``DECIMAL(p,s)`` for a literal with a fraction (``2.0``
included), ``DOUBLE`` for exponent forms, ``STRING``, ``BOOLEAN``, ``VOID``
for ``null``, ``OBJECT<...>`` and ``ARRAY<...>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is NULL or not JSON."""
    return F.try_parse_json(_col(text))


def kind(v: Column) -> Column:
    """JSON type name of a VARIANT value (NULL for SQL NULL)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True only for a JSON object; false for arrays, scalars, bad text and NULL."""
    return F.coalesce(kind(v).startswith("OBJECT<"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY<"), F.lit(False))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field(v: Column, name: str) -> Column:
    """The raw VARIANT value of a top-level key; SQL NULL when the key is absent."""
    return F.try_variant_get(v, _path(name), "variant")


def present(v: Column, name: str) -> Column:
    """The key exists in the object, whatever its value (``null`` included)."""
    return F.coalesce(field(v, name).isNotNull(), F.lit(False))


def is_json_null(v: Column, name: str) -> Column:
    """The key exists and holds an explicit JSON ``null``."""
    f = field(v, name)
    return F.coalesce(f.isNotNull() & F.is_variant_null(f), F.lit(False))


def present_not_null(v: Column, name: str) -> Column:
    f = field(v, name)
    return F.coalesce(f.isNotNull() & ~F.is_variant_null(f), F.lit(False))


def field_kind(v: Column, name: str) -> Column:
    return kind(field(v, name))


def is_string(v: Column, name: str) -> Column:
    return F.coalesce(field_kind(v, name) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column, name: str) -> Column:
    """A JSON integer literal (``2``), not ``2.0``, ``"2"`` or ``true``."""
    return F.coalesce(field_kind(v, name).isin(*INTEGER_KINDS), F.lit(False))


def is_number(v: Column, name: str) -> Column:
    """Any JSON number literal; numeric strings and booleans are not numbers."""
    k = field_kind(v, name)
    return F.coalesce(
        k.isin(*INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"),
        F.lit(False),
    )


def string_value(v: Column, name: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v, name), F.try_variant_get(v, _path(name), "string"))


def text_value(v: Column, name: str) -> Column:
    """The text of a scalar value: strings as themselves, numbers and booleans
    in their JSON spelling; NULL when absent or ``null``."""
    return F.try_variant_get(v, _path(name), "string")


def typed_value(v: Column, name: str, spark_type: str) -> Column:
    """The value converted to ``spark_type``; NULL when it does not convert."""
    return F.try_variant_get(v, _path(name), spark_type)


def nested(v: Column, *names: str) -> Column:
    """VARIANT value at a nested path of object keys."""
    path = "$" + "".join("['" + n.replace("'", "\\'") + "']" for n in names)
    return F.try_variant_get(v, path, "variant")
