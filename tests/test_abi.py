import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tickledger.functions import abi
from tests.logbuilder import word

EDGES = [0, 1, 255, 2**23 - 1, 2**23, 2**63 - 1, 2**63, 2**64 - 1, 2**64, 2**127, 2**128 - 1, 10**38 - 1, 10**38,
         2**160 - 1, 2**255 - 1, 2**255, 2**256 - 1]


def _decode(spark, values):
    df = spark.createDataFrame([(word(v),) for v in values], "w string")
    return df.select(
        abi.uint_text("w").alias("u"), abi.int_text("w").alias("i"), abi.uint128_decimal("w").alias("d"),
        abi.uint63_fits("w").alias("fits63"),
    ).collect()


def _check(values, rows):
    for v, r in zip(values, rows):
        signed = v - 2**256 if v >= 2**255 else v
        assert r.u == str(v)
        assert r.i == str(signed)
        assert (r.d is None) == (v >= 10**38)
        if r.d is not None:
            assert int(r.d) == v
        assert r.fits63 == (v < 2**63)


def test_edges_are_exact(spark):
    _check(EDGES, _decode(spark, EDGES))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=40))
def test_any_word_round_trips(spark, values):
    _check(values, _decode(spark, values))


def test_small_signed_and_unsigned(spark):
    rows = [("f" * 58 + "f27618",), (word(887272),), ("0" * 58 + "800000",), (word(3000),), ("f" * 64,)]
    df = spark.createDataFrame(rows, "w string")
    out = df.select(
        abi.int_small("w", 24).alias("i24"), abi.int_fits("w", 24).alias("ok24"),
        abi.uint_small("w", 24).alias("u24"), abi.uint_fits("w", 24).alias("uok24"),
    ).collect()
    assert (out[0].i24, out[0].ok24) == (-887272, True)
    assert (out[1].i24, out[1].ok24) == (887272, True)
    assert out[2].ok24 is False  # 2^23 does not fit a signed 24-bit integer
    assert (out[3].u24, out[3].uok24) == (3000, True)
    assert (out[4].i24, out[4].ok24) == (-1, True)


def test_address_is_last_twenty_bytes(spark):
    w = "ab" * 12 + "12" * 20
    out = spark.createDataFrame([(w,)], "w string").select(abi.address("w").alias("a")).first()
    assert out.a == "0x" + "12" * 20


def test_random_wide_values(spark):
    rnd = random.Random(7)
    values = [rnd.getrandbits(rnd.choice([8, 64, 100, 128, 160, 200, 256])) for _ in range(200)]
    _check(values, _decode(spark, values))
