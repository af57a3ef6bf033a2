"""String expressions for line endings, ASCII case conversion, CSV fields and paths."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The possessive quantifier keeps matching linear and avoids stack overflow on long fields.
_FIELD_AFTER_COMMA = r',((?:"[^"]*(?:""[^"]*)*+)?[^,]*)'

# Matches from a field's opening quote, or the second quote of an escaped pair, to the next quote.
_QUOTED_PIECE = r'(?:\A"|\G("))([^"]*)"?'


def drop_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def drop_byte_order_mark(text: Column) -> Column:
    """Strip a single leading byte-order mark (BOM)."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    A field that starts with a double quote extends to its closing quote, or to the end of the line
    if unterminated. A doubled quote inside it is an escaped quote, and text after the closing quote
    is appended to the field. Everything else is literal, and empty fields are empty strings.
    Spark's CSV reader is unsuitable because it skips blank lines and reads empty fields as nulls.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    has_quoted_field = line.startswith('"') | line.contains(',"')
    return when(has_quoted_field, transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, _QUOTED_PIECE, "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)


def base_name(path: Column | str) -> Column:
    """Return the last slash-separated segment of a path."""
    return substring_index(path, "/", -1)


def bucket_of(uri: Column | str) -> Column:
    """Return the bucket in `scheme://bucket/object`, or an empty string if the URI has none."""
    return base_name(substring_index(concat(uri, lit("//")), "/", 3))


def add_filename_timestamp(filename: Column | str, timestamp: Column) -> Column:
    """Return `<stem>_<timestamp><suffix>`. A leading or trailing dot does not start a suffix."""
    suffix = regexp_extract(filename, r"(?s).(\.[^.]++)\z", 1)
    stem = left(filename, length(filename) - length(suffix))
    return concat(stem, lit("_"), timestamp, suffix)
