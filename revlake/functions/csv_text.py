"""Parse CSV text stored in a string column.

`from_csv` parses a single record with a predefined schema. A delivered file contains many records and its own header,
so it is split with regular expressions instead. Possessive quantifiers keep matching at linear time and constant
stack depth, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote opens quoted text only at the start of a field; anywhere else it is a literal character.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_QUOTED_TEXT}"?+|")++'
_BLANK_LINES = r"[\r\n]*+"
_LINE_END = r"(?:\r\n|\n|\r)"


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )


def count_occurrences(text: Column, substring: str) -> Column:
    """Count occurrences of an ASCII substring. This is several times faster than `regexp_count`."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring)).cast("long")


def line_count(content: Column) -> Column:
    """Count physical lines, including those inside quoted fields. A trailing newline does not add a line."""
    newline_count = (
        count_occurrences(content, "\n")
        + count_occurrences(content, "\r")
        - count_occurrences(content, "\r\n")
    )
    is_terminated = content.endswith("\n") | content.endswith("\r") | (content == "")
    return newline_count + (~is_terminated).cast("long")


def split_records(content: Column) -> Column:
    """Split file content into records, header first. Empty lines are skipped and quoted line breaks are preserved."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def extract_first_records(content: Column, count: int) -> Column:
    """Extract the first `count` records, including the header, without scanning the rest of the file."""
    return split_records(
        regexp_extract(content, rf"^(?:{_BLANK_LINES}{_RECORD}){{0,{count}}}+", 0)
    )


def is_header_only(content: Column) -> Column:
    """Check whether the content ends after the first record and its optional line terminator."""
    return content.rlike(rf"^{_BLANK_LINES}{_RECORD}{_LINE_END}?+\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them."""
    unescaped = replace(
        regexp_extract(field, f'^"({_QUOTED_TEXT})', 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, f'^"{_QUOTED_TEXT}"?', "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_header(content: Column) -> Column:
    """Return the column names from a file's first record, or an empty array if it has no records."""
    return coalesce(
        transform(split_fields(get(extract_first_records(content, 1), 0)), unquote),
        array(),
    )
