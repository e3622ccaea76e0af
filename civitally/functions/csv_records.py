"""Validation and parsing of individual CSV records.

Fields are comma-delimited. A double-quoted field may contain commas, line breaks and escaped
(doubled) quotes; any other quote, or an unquoted line break, makes the record malformed. Spark's
CSV parser guesses at the fields of such records, so they are filtered out before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    from_json,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    to_json,
    transform,
    when,
)

from civitally.functions.text import blank_to_null
from civitally.schemas import column_names

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long records.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?>"{QUOTED_TEXT}"|[^",\r\n]*+)'

# Patterns for the first, last and middle lines of a record with multiline quoted fields.
OPENING_LINE = rf'(?:{FIELD},)*+"{QUOTED_TEXT}'
CLOSING_LINE = rf'{QUOTED_TEXT}"(?:,{FIELD})*+\r?'
INNER_LINE = rf'{QUOTED_TEXT}(?:",{OPENING_LINE})?'


def is_well_quoted(record: Column) -> Column:
    """Return whether the record's quoting is valid."""
    return record.rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")


def is_valid_record(record: Column, num_fields: int) -> Column:
    """Return whether the record is non-empty with exactly ``num_fields`` well-formed fields."""
    return record.rlike(rf"\A(?!\z){FIELD}(?:,{FIELD}){{{num_fields - 1}}}+\z")


def has_unpaired_quote(text: Column) -> Column:
    """Return whether the text has an odd number of double quotes."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def breaks_record_boundaries(record: Column) -> Column:
    """Return whether malformed quoting would stop the record from round-tripping through a file."""
    has_line_break = record.contains("\n") | record.contains("\r")
    return has_unpaired_quote(record) | (has_line_break & ~is_well_quoted(record))


def field_count(record: Column) -> Column:
    """Count the fields in a record; null if it is empty or has malformed quoting."""
    delimiter_count = length(regexp_replace(record, r'"[^"]*+"|[^,"]++', ""))
    return when((record != "") & is_well_quoted(record), delimiter_count + 1)


def parse_fields(record: Column, schema: str) -> Column:
    """Parse a valid record into a struct with the all-string ``schema``; empty fields are null."""
    names = split(lit(",".join(column_names(schema))), ",")
    field_map = map_from_arrays(names, transform(split_fields(record), blank_to_null))
    # Spark's parser is twice as fast as the regex, but reserves two code points for internal use.
    has_reserved_char = record.contains(chr(0)) | record.contains(chr(0xFFFF))
    parsed = from_csv(record, schema, {"escape": '"'})
    return when(has_reserved_char, from_json(to_json(field_map), schema)).otherwise(
        parsed
    )


def split_fields(record: Column) -> Column:
    """Split a well-quoted record of any length into a string array; empty fields stay empty."""

    def unquote(field: Column) -> Column:
        content = field.substr(lit(2), length(field) - 2)
        unescaped = replace(content, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({FIELD})"), 1)
    return transform(fields, unquote)
