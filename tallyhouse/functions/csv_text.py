"""CSV parsing expressions. Quoted fields may contain commas and line breaks.

A quote opens a quoted field only at the start of a field. *Well-formed* text has no stray quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_CONTENT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_PLAIN_CONTENT})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_THEN_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|{_PLAIN_CONTENT})"?+,'

_ANY_FIELD = f'(?>"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_ANY_FIELD},)*+"{_QUOTED_CONTENT}\z'
_CLOSED_FIELD = f'(?>"{_QUOTED_CONTENT}"|(?!")[^,]*+)'


def is_well_formed(line: Column) -> Column:
    """Check whether the line is a complete record with no unescaped or unclosed quotes."""
    return ~line.contains('"') | line.rlike(_WELL_FORMED_LINE)


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes; return null if it is malformed."""
    contents = regexp_extract_all(concat(line, lit(",")), lit(_CONTENT_THEN_COMMA))
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed(line), contents
    )


def unescaped(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a quoted field is still open at the end of the line."""
    return (concat(lit('"'), line) if starts_in_quotes else line).rlike(_ENDS_IN_QUOTES)


def has_closed_quotes(record: Column) -> Column:
    """Check whether every quoted field in the record ends with its closing quote."""
    return record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def parse_record_values(record: Column) -> Column:
    """Parse a record with no unclosed quotes into values, treating stray quotes as literals."""
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"([^,]*)'

    def parse_field(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, quoted_pattern, group) for group in (1, 2)
        )
        return when(
            field.startswith('"'), concat(unescaped(content), suffix)
        ).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_ANY_FIELD}),"))
    values = transform(fields, parse_field)
    return when(record.contains('"'), values).otherwise(split(record, ","))
