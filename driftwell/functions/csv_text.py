"""Column expressions for parsing CSV text, tolerant of malformed sensor input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from driftwell.functions.cleaning import as_column

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
DECIMAL_NUMBER = (
    r"^[ \t]*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*\z"
)


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF and drop blank lines."""
    return F.filter(split(text, r"\r?\n"), lambda line: line.rlike(r"\S"))


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into any number of fields, removing enclosing double quotes."""
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({QUOTED_FIELD}|[^,]*+),")
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"^{QUOTED_FIELD}\z"), unquoted).otherwise(field)


def decimal_number(field: Column | str) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid and infinity on overflow.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal notation.
    """
    field = as_column(field)
    return when(field.rlike(DECIMAL_NUMBER), field.try_cast("double"))
