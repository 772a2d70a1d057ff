"""Parse and format the fields of a single physical CSV line.

Feed files contain truncated and malformed lines that must be retained for diagnosis. Lines are
split here because ``from_csv`` does not expose the field count and treats an opening quote at the
end of a line as field content.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    replace,
    when,
)

from fantally.functions.text import find_all, replace_line_breaks

_QUOTED_CONTENT_PATTERN = '[^"]*(?:""[^"]*)*+'
_FIELD_PATTERN = f',((?:"{_QUOTED_CONTENT_PATTERN})?[^,]*)'


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes. An unclosed quote runs to the end of line."""
    return find_all(concat(lit(","), line), _FIELD_PATTERN, 1)


def unquote_field(raw_field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    content = regexp_extract(raw_field, f'^"({_QUOTED_CONTENT_PATTERN})', 1)
    return (
        when(raw_field.isin("", '"', '""'), lit(None))
        .when(raw_field.startswith('"'), replace(content, lit('""'), lit('"')))
        .otherwise(raw_field)
    )


def format_field(value: Column) -> Column:
    """Format a value as a single-line CSV field, quoted if needed. Null becomes an empty field."""
    single_line = replace_line_breaks(value)
    quote = lit('"')
    quoted = concat(quote, replace(single_line, quote, lit('""')), quote)
    return coalesce(
        when(value.contains(",") | value.contains('"'), quoted), single_line, lit("")
    )


def parse_integer(value: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits. Return null on invalid input or overflow."""
    return when(value.rlike(r"^[+-]?\d+\z"), value).try_cast(data_type)


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


def has_unbalanced_quotes(line: Column | str) -> Column:
    """Return whether a line has an odd number of double quotes, as in a truncated record."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
