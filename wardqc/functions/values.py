"""Column expressions for missing values, numeric text and type conversion.

Everything here builds JVM-side expressions, so callers stay inside
whole-stage code generation.  Two Spark behaviours shape these helpers:

* Spark's string-to-number cast is generous ('98.6F' and '1d' parse), so text
  is first matched against a strict number pattern.
* NaN sorts above every number and compares equal to itself, so it would count
  as an outlier or a value; every numeric helper turns it into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain number: optional sign, digits with an optional fraction or a point
# followed by digits, and an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A decimal number without exponent: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?[0-9]+([.][0-9]*)?$"

# The default extraction rule for numbers inside result text: the first run of
# digits, optionally followed by a point and more digits.  Sign, exponent and
# thousands separators are ignored on purpose ('-3.2' gives 3.2, '1,200' gives 1).
FIRST_UNSIGNED_DECIMAL = r"([0-9]+[.]?[0-9]*)"

# Text whose time of day is followed by an explicit zone: Z, an offset, or a named zone.
_HAS_ZONE = (
    r"(?i)[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?\s*"
    r"(z|[+-][0-9]{2}(:?[0-9]{2})?|(utc|gmt)([+-][0-9:]+)?|\[?[a-z_]+/[a-z_/]+\]?)$"
)

FLOATING = (T.DoubleType, T.FloatType)
INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
NUMERIC = FLOATING + INTEGRAL + (T.DecimalType,)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c) -> Column:
    """NaN as NULL for a floating column; other values unchanged."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c, dtype: T.DataType | None = None) -> Column:
    """True when the value is NULL, or NaN for floating types."""
    c = col_of(c)
    if dtype is None or isinstance(dtype, FLOATING):
        return c.isNull() | F.isnan(c) if dtype is not None else c.isNull()
    return c.isNull()


def strip_space(text) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(text), r"^\s+|\s+$", "")


def is_plain_number(text) -> Column:
    """True when stripped text is a plain number (see PLAIN_NUMBER); NULL stays NULL."""
    return strip_space(text).rlike(PLAIN_NUMBER)


def parse_double(text) -> Column:
    """Text to double when it is a plain number, else NULL."""
    t = strip_space(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def extract_first_number(text, pattern: str = FIRST_UNSIGNED_DECIMAL) -> Column:
    """First match of `pattern` (group 1) in the text as a double; NULL when absent."""
    t = col_of(text)
    hit = F.regexp_extract(t, pattern, 1)
    return F.when(hit != "", hit.try_cast("double"))


def to_double(c, dtype: T.DataType) -> Column:
    c = col_of(c)
    if isinstance(dtype, T.StringType):
        return null_nan(parse_double(c))
    if isinstance(dtype, T.BooleanType):
        return c.cast("double")
    if isinstance(dtype, NUMERIC):
        return null_nan(c.cast("double"))
    return c.try_cast("double")


def to_long(c, dtype: T.DataType) -> Column:
    """Whole numbers, truncating fractions toward zero; anything else NULL."""
    c = col_of(c)
    if isinstance(dtype, T.StringType):
        t = strip_space(c)
        return F.when(t.rlike(DECIMAL_NUMBER), F.regexp_extract(t, "^([+-]?[0-9]+)", 1).try_cast("bigint"))
    if isinstance(dtype, FLOATING):
        return F.when(~F.isnan(c), c.try_cast("bigint"))
    if isinstance(dtype, T.BooleanType):
        return c.cast("bigint")
    return c.try_cast("bigint")


def to_boolean(c, dtype: T.DataType) -> Column:
    """'true'/'false' in any case; otherwise a number is true when non-zero."""
    c = col_of(c)
    if isinstance(dtype, T.StringType):
        t = F.lower(strip_space(c))
        num = parse_double(t)
        return (
            F.when(t == "true", F.lit(True))
            .when(t == "false", F.lit(False))
            .when(num.isNotNull() & ~F.isnan(num), num != 0)
        )
    if isinstance(dtype, FLOATING):
        return F.when(~F.isnan(c), c != 0)
    if isinstance(dtype, NUMERIC):
        return c != 0
    return c.try_cast("boolean")


def _fields_as_utc(ntz: Column) -> Column:
    """A zone-less timestamp's wall-clock fields read as UTC."""
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"),
    )


def to_timestamp_utc(c, dtype: T.DataType) -> Column:
    """Any date or time value as a UTC timestamp; zone-less text and dates mean UTC."""
    c = col_of(c)
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.DateType):
        return F.timestamp_seconds(F.unix_date(c).cast("bigint") * F.lit(86400))
    if isinstance(dtype, T.TimestampNTZType):
        return _fields_as_utc(c)
    if isinstance(dtype, T.StringType):
        t = strip_space(c)
        return F.when(t.rlike(_HAS_ZONE), t.try_cast("timestamp")).otherwise(
            _fields_as_utc(t.try_cast("timestamp_ntz"))
        )
    if isinstance(dtype, INTEGRAL):
        return F.timestamp_micros(c.cast("bigint"))
    return c.try_cast("timestamp")


def to_string(c, dtype: T.DataType) -> Column:
    c = col_of(c)
    if isinstance(dtype, FLOATING):
        return F.when(~F.isnan(c), c.cast("string"))
    return c.cast("string")


def convert(c, dtype: T.DataType, target: str) -> Column:
    """Convert one column to a declared Spark type, per cell; failures become NULL."""
    if target == "double":
        return to_double(c, dtype)
    if target == "bigint":
        return to_long(c, dtype)
    if target == "boolean":
        return to_boolean(c, dtype)
    if target == "timestamp":
        return to_timestamp_utc(c, dtype)
    if target == "string":
        return to_string(c, dtype)
    return col_of(c).try_cast(target)
