"""Wire codecs: money decoding vectors, round trips, exact timestamps."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshift.functions.codec import (
    decode_money,
    encode_money,
    micros_to_timestamp,
    timestamp_to_micros,
    utf8_text,
)

# Base64 text of big-endian two's-complement cents and the decimal it encodes.
MONEY_VECTORS = [
    ("AA==", Decimal("0.00")),
    ("/w==", Decimal("-0.01")),
    ("fw==", Decimal("1.27")),
    ("AIA=", Decimal("1.28")),
    ("gA==", Decimal("-1.28")),
    ("/38=", Decimal("-1.29")),
    ("B88=", Decimal("19.99")),
    ("A41+pMZ//w==", Decimal("9999999999999.99")),
    ("/HKBWzmAAQ==", Decimal("-9999999999999.99")),
    ("A41+pMaAAA==", None),
    ("", Decimal("0.00")),
    (None, None),
    ("A", None),
    ("!!!", None),
    ("B8!8=", None),
    ("AA", None),
    (" AA==", None),
    ("AAAAAAAAAAAAAH8=", Decimal("1.27")),
]


def test_money_vectors(spark):
    df = spark.createDataFrame([(v,) for v, _ in MONEY_VECTORS], "v string")
    got = [r[0] for r in df.select(decode_money("v")).collect()]
    assert got == [d for _, d in MONEY_VECTORS]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(10**15) + 1, max_value=10**15 - 1), min_size=1, max_size=40))
def test_money_round_trip(spark, cents):
    values = [Decimal(c).scaleb(-2) for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(15,2)")
    out = df.select(decode_money(encode_money("v")).alias("d"), "v").collect()
    assert all(r.d == r.v for r in out)


def test_micros_exact_for_old_values(spark):
    # Microsecond values from 2004, which a floating-point detour would round.
    micros = [1_088_000_000_123_457 + i * 7_919 for i in range(200)]
    df = spark.createDataFrame([(m,) for m in micros], "m long")
    out = df.select(micros_to_timestamp("m").alias("t")).select(timestamp_to_micros("t").alias("back"), "t").collect()
    assert [r.back for r in out] == micros
    first = datetime.fromtimestamp(micros[0] / 1e6, tz=timezone.utc)
    assert out[0].t.year == first.year == 2004


def test_utf8_text_rejects_invalid_bytes(spark):
    df = spark.createDataFrame([(b'{"a":1}',), (b"\xff\xfe{}",), (None,), (b"",)], "b binary")
    assert [r[0] for r in df.select(utf8_text("b")).collect()] == ['{"a":1}', None, None, ""]
