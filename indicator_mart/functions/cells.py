"""Column expressions for parsing the text cells of a feed.

Coded cells have the form ``CODE: label``. Codes and labels are not trimmed or case-folded,
and null cells are treated as empty strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    get,
    lit,
    octet_length,
    regexp_extract,
    rlike,
    split,
    substring_index,
    when,
)

DELIMITER = ": "

# Matches an integer on its own or followed by a dash and any suffix ("2000-05", "2000-Q2").
# A leading minus counts as the first dash, so a negative year cannot have a suffix.
_YEAR_PATTERN = r"\A\s*+(-\d++(?=\s*+\z)|\+?\d++(?=\s*+(?:-|\z)))"

# Spark's cast alone would also accept "NaN", "12d" and hexadecimal forms.
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)

_ASCII_WHITESPACE = " \t\n\x0b\f\r"


def text(cell: Column | str) -> Column:
    """Return the cell's text, replacing null with an empty string."""
    return coalesce(cell, lit(""))


def trim_whitespace(cell: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text(cell), lit(_ASCII_WHITESPACE))


def code(cell: Column | str) -> Column:
    """Return the text before the first delimiter, or the whole cell if there is none."""
    return substring_index(text(cell), DELIMITER, 1)


def has_label(cell: Column | str) -> Column:
    return contains(text(cell), lit(DELIMITER))


def label(cell: Column | str) -> Column:
    """Return the text after the first delimiter, or null if there is none."""
    return get(split(cell, DELIMITER, 2), 1)


def unit_label(cell: Column | str) -> Column:
    """Return the text after the first delimiter, or the whole cell if there is none."""
    return coalesce(label(cell), text(cell))


def status_label(cell: Column | str) -> Column:
    """Return only the second delimited field, or the whole cell if there is no delimiter."""
    return substring_index(substring_index(text(cell), DELIMITER, 2), DELIMITER, -1)


def year(cell: Column | str) -> Column:
    """Parse the leading year of a period, or return null if it is invalid or overflows 32 bits."""
    prefix = substring_index(cell, "-", 1)
    # Fast path: four bytes that cast to 1000 or more must be four digits. This covers nearly
    # all periods and is several times cheaper than the regex.
    is_four_digits = (octet_length(prefix) == 4) & (prefix.try_cast("int") >= 1000)
    return (
        when(is_four_digits, prefix)
        .otherwise(regexp_extract(cell, _YEAR_PATTERN, 1))
        .try_cast("int")
    )


def is_number(cell: Column | str) -> Column:
    """Check whether the cell is a number in decimal or scientific notation, or infinity."""
    return (octet_length(text(cell)) > 0) & rlike(cell, lit(_NUMBER_PATTERN))


def number(cell: Column | str) -> Column:
    """Parse the cell as a double. Non-numeric text becomes null, never NaN."""
    return when(is_number(cell), text(cell).try_cast("double"))
