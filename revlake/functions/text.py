"""Column expressions for normalizing categories, identifiers and messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    upper,
    when,
)

from revlake.functions import ColumnOrName, as_column

# The code points with Unicode's White_Space property.
_SPACES = [
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _SPACES))

# Placeholders for null categories and countries after normalization.
MISSING_CATEGORY = "none"
MISSING_COUNTRY = "UNKNOWN"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~as_column(text).rlike(r"\P{IsWhite_Space}")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text so that variants of the same value compare equal."""
    return lower(trim(text))


def normalize_category(text: ColumnOrName, usual: Sequence[str] = ()) -> Column:
    """Trim and lowercase a category. Null becomes 'none' to distinguish it from the null of a failed lookup.

    Values in `usual` are known to have no padding, so they skip the expensive trim.
    """
    normalized = coalesce(normalize_text(text), lit(MISSING_CATEGORY))
    return (
        when(as_column(text).isin(*usual), lower(text)).otherwise(normalized)
        if usual
        else normalized
    )


def normalize_country(text: ColumnOrName) -> Column:
    """Trim and uppercase a country. Null becomes 'UNKNOWN'."""
    return coalesce(upper(trim(text)), lit(MISSING_COUNTRY))


def normalize_subscription_id(text: ColumnOrName) -> Column:
    """Standardize IDs from both billing systems: 'sub_007', 'Sub-007' and 'SUB007' all become 'SUB-007'."""
    return regexp_replace(upper(trim(text)), r"SUB_|^SUB(?=[0-9])", "SUB-")


def repair_customer_id(text: ColumnOrName) -> Column:
    """Replace underscores with hyphens to fix a common typo: 'CUST_0178' becomes 'CUST-0178'."""
    return replace(text, lit("_"), lit("-"))


def phrase(message: ColumnOrName) -> Column:
    """Lowercase and trim a message and collapse its whitespace so that duplicates compare equal."""
    return lower(F.trim(regexp_replace(message, r"\p{IsWhite_Space}+", " ")))


def words(message: ColumnOrName, min_letters: int = 1) -> Column:
    """Tokenize a message into lowercase sequences of letters. A null message yields an empty array."""
    word_pattern = rf"[\p{{L}}\p{{M}}]{{{min_letters},}}"
    return regexp_extract_all(lower(coalesce(message, lit(""))), lit(word_pattern), 0)
