"""Strict parsers for string columns. Unparseable values return null instead of raising an error."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, substring, when

from revlake.domain import DATE_FORMATS, NULL_MARKERS
from revlake.functions import ColumnOrName, as_column
from revlake.functions.text import normalize_text

# Strings parsed as true.
TRUE_VALUES = ("true", "1", "yes")

# Date and time format fields, mapped to the regex each must match.
_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_TIME_FIELDS = {"HH": "(?:[01][0-9]|2[0-3])", "mm": "[0-5][0-9]", "ss": "[0-5][0-9]"}

_NUMBER_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def date_format(pattern: str) -> str:
    """Validate a date format: `yyyy`, `MM` and `dd` are required, `HH`, `mm` and `ss` optional, and the rest literal."""
    if not all(
        (field in _DATE_FIELDS) <= pattern.count(field) <= 1
        for field in _DATE_FIELDS | _TIME_FIELDS
    ):
        raise ValueError(
            f"A date format has yyyy, MM and dd once, and HH, mm and ss at most once, unlike {pattern!r}."
        )
    return pattern


def parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first of `formats` that matches exactly and yields a valid date.

    A plain cast would also accept '2023-05' and padded values, and Spark's own formats depend on the session time zone.
    """
    return coalesce(
        *(_parse_date_with_format(as_column(text), pattern) for pattern in formats)
    )


def is_past_midnight(
    text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Check whether a value accepted by `parse_date` has a time component other than 00:00:00."""
    text = as_column(text)
    if not any(field in pattern for pattern in formats for field in _TIME_FIELDS):
        return lit(False)
    time_candidates = (
        when(
            _parse_date_with_format(text, pattern).isNotNull(),
            concat_ws("", *_extract_fields(text, pattern, _TIME_FIELDS)),
        )
        for pattern in formats
    )
    return coalesce(*time_candidates, lit("")).rlike("[1-9]")


def _extract_fields(text: Column, pattern: str, fields: Sequence[str]) -> list[Column]:
    return [
        substring(text, pattern.index(field) + 1, len(field))
        for field in fields
        if field in pattern
    ]


def _parse_date_with_format(text: Column, pattern: str) -> Column:
    field_regexes = _DATE_FIELDS | _TIME_FIELDS
    tokens = re.split(f"({'|'.join(field_regexes)})", date_format(pattern))
    matches_format = text.rlike(
        "^"
        + "".join(field_regexes.get(token) or re.escape(token) for token in tokens)
        + r"\z"
    )
    iso_date = (
        text
        if pattern == "yyyy-MM-dd"
        else concat_ws("-", *_extract_fields(text, pattern, _DATE_FIELDS))
    )
    return when(matches_format, iso_date.try_cast("date"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double. A plain cast would also accept 'NaN', 'Infinity' and '79d'."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_boolean(text: ColumnOrName) -> Column:
    """Return true for `TRUE_VALUES`, ignoring case and padding, and false for anything else, including null."""
    return coalesce(normalize_text(text).isin(*TRUE_VALUES), lit(False))


def null_if_marker(text: ColumnOrName, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match one of `markers` with null."""
    text = as_column(text)
    return when(~text.isin(*markers), text)
