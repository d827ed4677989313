"""Value expressions: missing values, number recognition and canonical text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.options import BOOLEAN_TOKENS, MISSING_TOKENS

# A number as text: optional sign, digits with optional fraction (or a fraction
# alone), optional exponent.
NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES + FLOATING_TYPES)


def is_floating_type(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING_TYPES)


def type_name(dt: T.DataType) -> str:
    """Short SQL type name: bigint, int, double, string, timestamp, ..."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def as_double(c: Column, dt: T.DataType) -> Column:
    """The value as a double; NULL for missing (NULL or NaN)."""
    d = c.cast("double")
    if is_floating_type(dt):
        return F.when(~F.isnan(d), d)
    return d


def finite(x: Column) -> Column:
    """A double, or NULL where it is infinite."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def less(x: Column, whole: Column, shift: Column, all_values: bool = True) -> Column:
    """The value ``x`` less about ``shift``: in 64-bit arithmetic where it is the whole number ``whole``.

    Other values are rounded by this; they stay as they are unless ``all_values`` is set."""
    exact = F.try_subtract(whole, shift.try_cast("bigint")).cast("double")
    return F.coalesce(F.when(whole.isNotNull(), exact), x - F.coalesce(shift, F.lit(0.0)) if all_values else x)


def is_missing(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def coerce_number(text: Column) -> Column:
    """Text to double where, trimmed of spaces, it is a plain decimal number."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double") + F.lit(0.0))


def is_missing_token(text: Column) -> Column:
    return text.isNull() | text.isin(*MISSING_TOKENS)


def is_boolean_token(text: Column) -> Column:
    return text.isin(*BOOLEAN_TOKENS)


def _sci_to_plain(sci: Column) -> Column:
    """'-1.2345000e+07' -> '-12345000.0'; always one fractional digit or more."""
    mant = F.substring_index(sci, "e", 1)
    e = F.substring_index(sci, "e", -1).cast("int")
    neg = mant.startswith("-")
    digits = F.rtrim(F.replace(F.replace(mant, F.lit("-"), F.lit("")), F.lit("."), F.lit("")), F.lit("0"))
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    int_part = F.when(n <= e + 1, F.rpad(digits, e + 1, "0")).otherwise(F.substring(digits, 1, e + 1))
    frac = F.when(n > e + 1, digits.substr(e + 2, n)).otherwise(F.lit("0"))
    body = F.when(e >= 0, F.concat(int_part, F.lit("."), frac)).otherwise(
        F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    )
    return F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body)


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, without exponent.

    Tries 15, 16 and 17 significant digits and keeps the first that reads
    back as the same double.  -0.0 prints as 0.0; infinities as inf and
    -inf; NaN and NULL give NULL.
    """
    x = x + F.lit(0.0)
    # 15 digits always suffice to find the shortest form of a normal double
    # whose shortest form has at most 15 digits; subnormals have fewer
    # significant bits, so every precision is tried for them.
    normal = F.array(*[F.lit(f"%.{p}e") for p in (14, 15, 16)])
    subnormal = F.array(*[F.lit(f"%.{p}e") for p in range(0, 17)])
    fmts = F.when(F.abs(x) < F.lit(2.2250738585072014e-308), subnormal).otherwise(normal)
    cands = F.transform(fmts, lambda f: _sci_to_plain(F.call_function("format_string", f, x)))
    ok = F.filter(cands, lambda t: t.try_cast("double") == x)
    finite = F.coalesce(ok[0], F.element_at(cands, -1))
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(finite)
    )


def timestamp_text(ts: Column) -> Column:
    """UTC 'yyyy-MM-dd HH:mm:ss', plus '.ffffff' only when the fraction is nonzero."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    full = F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def value_text(c: Column, dt: T.DataType) -> Column:
    """Canonical text of a non-missing value of type ``dt``."""
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return double_text(c.cast("double"))
    if isinstance(dt, INTEGRAL_TYPES):
        return c.cast("string")
    if isinstance(dt, T.TimestampType):
        return timestamp_text(c)
    if isinstance(dt, T.TimestampNTZType):
        return F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.000000$", "")
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def distinct_key(c: Column, dt: T.DataType) -> Column:
    """A value that is equal for equal cells: doubles normalise -0.0, text stays exact."""
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return (c.cast("double") + F.lit(0.0)).cast("string")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dt, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def typed_key(c: Column, dt: T.DataType) -> tuple[Column, Column, Column]:
    """(whole, number, text), one of which holds a non-missing value; ``typed_key_text`` makes its distinct key."""
    none = F.lit(None)
    whole, number, text = none.cast("bigint"), none.cast("double"), none.cast("string")
    if isinstance(dt, INTEGRAL_TYPES):
        whole = c.cast("bigint")
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        whole = F.unix_micros(c.cast("timestamp"))
    elif isinstance(dt, FLOATING_TYPES):
        number = as_double(c, dt) + F.lit(0.0)
    else:
        text = distinct_key(c, dt)
    return whole.alias("whole"), number.alias("number"), text.alias("text")


def typed_key_text() -> Column:
    """The distinct key of a value given as ``typed_key``."""
    return F.coalesce("text", F.col("whole").cast("string"), F.col("number").cast("string"))


def row_digest(keys: Column) -> Column:
    """A digest of fixed width that is equal for rows with equal ``keys``, an array of texts and NULLs."""
    return F.unhex(F.sha2(F.to_json(keys).cast("binary"), 256))


def key_text(key: Column, dtype: Column) -> Column:
    """Canonical text from a distinct key, given the column's type name."""
    return (
        F.when(dtype.isin("double", "float") | dtype.startswith("decimal"), double_text(key.try_cast("double")))
        .when(dtype == "timestamp", timestamp_text(F.timestamp_micros(key.try_cast("bigint"))))
        .when(dtype == "boolean", F.when(key == "true", F.lit("True")).when(key == "false", F.lit("False")))
        .otherwise(key)
    )
