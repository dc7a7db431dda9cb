"""Column expressions for cleaning invalid feature values and labels."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, expr, lit, lower, nullif

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _in_finite_range(column: str) -> str:
    return f"{quoted(column)} >= {-sys.float_info.max}D AND {quoted(column)} <= {sys.float_info.max}D"


def is_finite(column: str) -> Column:
    """Check whether a value is finite (null for null input). Uses a range check to allow predicate pushdown."""
    return expr(_in_finite_range(column))


def all_finite(columns: Sequence[str]) -> Column:
    """Return true where every column is finite, otherwise false or null."""
    return expr(" AND ".join(map(_in_finite_range, columns)))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return expr(f"IF({_in_finite_range(column)}, {quoted(column)}, NULL)")


def floor_at_zero(column: str) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return expr(f"IF({quoted(column)} < 0, 0D, {quoted(column)})")


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def normalize_label(label: Column | str) -> Column:
    """Lowercase a label and trim Unicode whitespace; return null if the result is empty."""
    return nullif(lower(btrim(label, lit(WHITESPACE))), lit(""))
