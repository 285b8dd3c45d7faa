"""Column expressions for raw text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    lit,
    replace,
    substring_index,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Unicode whitespace plus the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace, unlike `trim`, which only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def first_field(line: Column | str) -> Column:
    """Extract the transaction ID without splitting the line, regardless of its field count."""
    return trim(substring_index(line, ",", 1))


def quote_csv_value(text: Column) -> Column:
    """Quote a CSV value only if it contains a comma, a double quote or a line break."""
    quote_char = lit('"')
    quoted = concat(quote_char, replace(text, quote_char, lit('""')), quote_char)
    needs_quotes = reduce(or_, (text.contains(char) for char in ',"\r\n'))
    return when(needs_quotes, quoted).otherwise(text)


def decode_file_name(encoded: str) -> Column:
    """Percent-decode `_metadata.file_name`, treating `+` as a literal rather than a space."""
    decoded = f"url_decode(replace({encoded}, '+', '%2B'))"
    return expr(f"IF(contains({encoded}, '%'), {decoded}, {encoded})")
