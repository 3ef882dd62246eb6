"""Column-level conversions between wire encoding and logical values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation: no Python worker is involved.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard base64 alphabet with '=' padding and nothing else: whole quads,
# optionally ending in one padded quad.
BASE64_STRICT = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_to_text(c) -> Column:
    """Binary message bytes as UTF-8 text; null stays null, empty stays empty."""
    return _col(c).cast("string")


def utf8_text(c) -> Column:
    """Binary as text, or null when the bytes are not valid UTF-8."""
    text = _col(c).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def single_json(text: Column) -> Column:
    """``text`` when it is exactly one JSON value, else null.

    Spark's JSON functions stop reading after the first value.  As the first of two
    array elements, a value that is followed by anything else breaks or lengthens the array.
    """
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, text)


def decode_money(c, precision: int = 15, scale: int = 2) -> Column:
    """Decode a wire NUMERIC: base64 of a big-endian two's-complement integer.

    The unscaled integer is divided by ``10**scale``.  Empty text is zero;
    null, text that is not strict base64, or a value that does not fit
    ``decimal(precision, scale)`` gives null.  Byte strings longer than eight
    bytes are accepted when the extra leading bytes are only sign extension.
    """
    text = _col(c)
    digits = F.hex(F.try_to_binary(text, F.lit("base64")))
    # Drop sign-extension bytes that carry no value: 00 before a positive
    # byte, FF before a negative one.
    digits = F.regexp_replace(digits, r"^(00)+(?=[0-7])", "")
    digits = F.regexp_replace(digits, r"^(FF)+(?=[89A-F])", "")
    negative = F.substring(digits, 1, 1) >= F.lit("8")
    word = F.when(negative, F.lpad(digits, 16, "F")).otherwise(F.lpad(digits, 16, "0"))
    unscaled = F.conv(word, 16, -10).cast(T.LongType())
    value = unscaled.cast(T.DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(
        text.rlike(BASE64_STRICT) & (F.length(digits) <= 16),
        value.try_cast(T.DecimalType(precision, scale)),
    )


def encode_money(c, scale: int = 2) -> Column:
    """Encode a decimal as wire NUMERIC text: the inverse of :func:`decode_money`.

    Uses the shortest two's-complement byte string that holds the unscaled
    value, as the connector does.
    """
    value = _col(c)
    unscaled = (value * F.lit(Decimal(10) ** scale)).cast(T.LongType())
    raw = F.hex(unscaled)
    positive = F.when(F.length(raw) % 2 == 1, F.concat(F.lit("0"), raw)).otherwise(raw)
    positive = F.when(F.substring(positive, 1, 1) >= F.lit("8"), F.concat(F.lit("00"), positive)).otherwise(
        positive
    )
    negative = F.regexp_replace(raw, r"^(FF)+(?=[89A-F])", "")
    digits = F.when(unscaled < 0, negative).otherwise(positive)
    return F.when(value.isNotNull(), F.base64(F.unhex(digits)))


def micros_to_timestamp(c) -> Column:
    """Epoch microseconds to an exact instant (no floating point on the way)."""
    return F.timestamp_micros(_col(c))


def timestamp_to_micros(c) -> Column:
    """An instant back to epoch microseconds; inverse of :func:`micros_to_timestamp`."""
    return F.unix_micros(_col(c))
