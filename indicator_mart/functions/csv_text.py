"""Column expressions for parsing CSV text stored in a column.

The dialect is RFC 4180: a quoted cell may contain commas, line breaks and doubled quotes,
backslashes are literal, and LF or CRLF ends a record. Quotes inside an unquoted cell are also
literal. ``from_csv`` is unsuitable because it requires a fixed column order and does not report
the number of cells in a record.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# An opening quote is only recognized at the start of a cell. Possessive quantifiers keep
# matching linear and avoid stack overflows on long cells.
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+"?)++|"|\r(?!\n|\z))++'
_VALID_QUOTING_PATTERN = (
    r'\A(?:[^"]++|(?<=[^,\n])"|(?:"[^"]*+")++(?=,|\r?\n|\r?\z))*+\z'
)
_CELL_PATTERN = r'\G((?:"[^"]*+")++|[^,]*+),'


def strip_byte_order_mark(content: Column) -> Column:
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    return when(has_bom, substr(content, lit(2))).otherwise(content)


def split_records(content: Column) -> Column:
    """Split file content into records, skipping blank lines."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def first_record(content: Column) -> Column:
    """Return the first record in the file content, or null if there is none."""
    return regexp_substr(content, lit(_RECORD_PATTERN))


def split_raw_cells(record: Column) -> Column:
    """Split a record into cells, preserving their original quoting."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_PATTERN), 1)
    return when(record.contains('"'), cells).otherwise(split(record, ","))


def unquoted(cell: Column) -> Column:
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def has_valid_quoting(text: Column) -> Column:
    """Check that every quoted cell has a closing quote with no trailing characters."""
    return ~text.contains('"') | text.rlike(_VALID_QUOTING_PATTERN)
