"""Column expressions for keys and missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A floating value with NaN read as missing, as a spreadsheet's blank cell is."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def is_missing(c) -> Column:
    """True when a numeric value is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def int_key(c, dtype: str = "double", key_type: str = "int") -> Column:
    """Convert a raw product key to a whole-number key.

    Fractions round to the nearest whole number with halves going to the even
    neighbour (2.5 -> 2, 3.5 -> 4, -2.7 -> -3). A key outside the target range
    ends the job with an error rather than wrapping or turning null. Text keys
    are parsed exactly as decimals first, and text that is not a number stops
    the job whatever the session's ANSI setting. ``key_type='long'`` widens the range
    to 64 bits for catalogues whose keys outgrow 32 bits.
    """
    c = _col(c)
    if dtype == "string":
        parsed = c.try_cast("decimal(38,10)")
        parsed = F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("malformed product key: "), c)),
        ).otherwise(parsed)
        rounded = F.bround(parsed, 0)
    else:
        rounded = F.bround(c.cast("double"), 0)
    if key_type == "long":
        return rounded.cast("long")
    out_of_range = (rounded < F.lit(INT_MIN)) | (rounded > F.lit(INT_MAX))
    return (
        F.when(
            out_of_range,
            F.raise_error(F.concat(F.lit("product key out of 32-bit range: "), c.cast("string"))),
        )
        .otherwise(rounded.cast("int"))
        .cast("int")
    )


def is_whole(c) -> Column:
    """True when a present numeric key has no fractional part."""
    c = _col(c)
    return c == F.bround(c, 0)
