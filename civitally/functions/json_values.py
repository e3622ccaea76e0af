"""Parsing and inspection of JSON payloads as Variant values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    lower,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = "end of the JSON text"


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a Variant; null unless the entire text is a single JSON value.

    Spark stops after the first value and ignores trailing content. Wrapping the text in an
    array with a trailing sentinel forces it to consume the entire input.
    """
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    valid = F.filter(
        array(parsed), lambda value: json_field(value, "$[1]") == _END_SENTINEL
    )
    return json_field(get(valid, 0), "$[0]", "variant")


def parse_elements(text: Column) -> Column:
    """Parse a JSON array into an array of Variants; null unless the entire text is one array.

    A large array could exceed the size limit of a single Variant. As in ``parse_payload``, the
    sentinel confirms that Spark consumed the entire input.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]'))
    parsed = array(from_json(wrapped, "array<array<variant>>", strict_options))
    valid = F.filter(
        parsed, lambda parts: json_field(get(get(parts, 1), 0), "$") == _END_SENTINEL
    )
    return get(get(valid, 0), 0)


def json_field(payload: Column, path: str, as_type: str = "string") -> Column:
    """The value at a path such as ``$.location.latitude``; null if missing or JSON null.

    Read as a string, a value that is not one gives its JSON text.
    """
    return try_variant_get(payload, path, as_type)


def has_field(payload: Column, path: str) -> Column:
    """Return whether the path exists, even if its value is JSON null."""
    return json_field(payload, path, "variant").isNotNull()


def members(payload: Column) -> Column:
    """Cast a JSON object to a map; null for any other JSON type."""
    return payload.try_cast("map<string,variant>")


def is_object(payload: Column) -> Column:
    """Return whether the value is a JSON object. Any object casts to a struct; no other type does."""
    return payload.try_cast("struct<any:variant>").isNotNull()


def json_type(payload: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_name = lower(substring_index(schema_of_variant(payload), "<", 1))
    return (
        when(type_name.isin("string", "boolean", "object", "array"), type_name)
        .when(type_name == "void", "null")
        .when(type_name.isNotNull(), "number")
    )


def row_to_json(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
