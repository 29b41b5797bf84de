"""Column expressions that read 32-byte ABI words out of hex log payloads.

A word is 64 lower-case hex digits without the ``0x`` prefix. Functions here
take the word as SQL text (usually a column name such as ``"w0"``, or the
result of :func:`topic_word_sql` / :func:`data_word_sql`) and return a
pyspark Column. Everything is a built-in Spark expression, so decoding stays
in Catalyst and on the JVM; no Python runs per row.

Topics and data are lower-cased first (:func:`lower_topics`), which makes
every comparison here independent of hex letter case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_RE = "^0x[0-9a-f]{64}$"
DATA_RE = "^0x([0-9a-f]{64})*$"
ZERO_ADDRESS = "0x" + "0" * 40
ZERO_WORD = "0" * 64

# 10^38, the first value that no longer fits decimal(38,0), as HI * 2^64 + LO.
_DEC38_HI = 5421010862427522170
_DEC38_LO = 687399551400673280


def lower_topics(topics: Column) -> Column:
    return F.transform(topics, lambda t: F.lower(t))


def topic_word_sql(topics: str, i: int | str) -> str:
    """SQL for the word of topic ``i`` (0 is the event signature); NULL when absent."""
    return f"substring(get({topics}, {i}), 3, 64)"


def data_word_sql(data: str, i: int | str) -> str:
    """SQL for data word ``i`` counting from 0."""
    return f"substr({data}, 3 + 64 * ({i}), 64)"


def topics_are_words(topics: Column) -> Column:
    return F.forall(topics, lambda t: t.rlike(WORD_RE))


def data_is_hex(data: Column) -> Column:
    return data.isNotNull() & data.rlike("^0x[0-9a-f]*$")


def _w(w: str) -> Column:
    return F.expr(w)


def _prefix_is(w: str, n: int, digit: str) -> str:
    return f"(substring({w}, 1, {n}) = '{digit * n}')"


def address(w: str) -> Column:
    """An address is the last 20 bytes of its word."""
    return F.concat(F.lit("0x"), F.substring(_w(w), 25, 40))


def is_zero(w: str) -> Column:
    return _w(w) == F.lit(ZERO_WORD)


def uint_fits(w: str, bits: int) -> Column:
    return F.expr(_prefix_is(w, 64 - bits // 4, "0"))


def _low_sql(w: str, digits: int, base: int = 10) -> str:
    return f"conv(substring({w}, {65 - digits}, {digits}), 16, {base})"


def uint_small(w: str, bits: int) -> Column:
    """Unsigned integer from the low ``bits`` (at most 62) bits, as bigint."""
    return F.expr(f"cast({_low_sql(w, bits // 4)} as bigint)")


def _negative_sql(w: str, nd: int) -> str:
    return f"(substring({w}, {65 - nd}, 1) in ('8', '9', 'a', 'b', 'c', 'd', 'e', 'f'))"


def _int_fits_sql(w: str, bits: int) -> str:
    nd = bits // 4
    return f"(case when {_negative_sql(w, nd)} then {_prefix_is(w, 64 - nd, 'f')} else {_prefix_is(w, 64 - nd, '0')} end)"


def int_fits(w: str, bits: int) -> Column:
    """True when the word is a properly sign-extended ``bits``-bit integer."""
    return F.expr(_int_fits_sql(w, bits))


def int_small(w: str, bits: int) -> Column:
    """Signed two's-complement integer of the low ``bits`` (at most 32) bits."""
    raw = f"cast({_low_sql(w, bits // 4)} as bigint)"
    return F.expr(f"case when {raw} >= {1 << (bits - 1)}L then {raw} - {1 << bits}L else {raw} end")


def _uint63_fits_sql(w: str) -> str:
    return f"({_prefix_is(w, 48, '0')} and substring({w}, 49, 1) in ('0', '1', '2', '3', '4', '5', '6', '7'))"


def uint63_fits(w: str) -> Column:
    """True when the word is an unsigned value of at most 2^63 - 1."""
    return F.expr(_uint63_fits_sql(w))


def uint63(w: str) -> Column:
    return F.expr(f"cast({_low_sql(w, 16)} as bigint)")


def _halves(w: str) -> tuple[str, str]:
    return tuple(f"cast(conv(substring({w}, {at}, 16), 16, 10) as decimal(20,0))" for at in (33, 49))


def _uint128_fits_sql(w: str) -> str:
    hi, lo = _halves(w)
    return f"({_prefix_is(w, 32, '0')} and ({hi} < {_DEC38_HI}L or ({hi} = {_DEC38_HI}L and {lo} < {_DEC38_LO}L)))"


def uint128_fits_decimal(w: str) -> Column:
    """True when the word is below 10^38, so it fits decimal(38,0)."""
    return F.expr(_uint128_fits_sql(w))


def _uint128_sql(w: str) -> str:
    """A word known to be below 10^38, as ``hi * 2^64 + lo`` from two 64-bit halves in decimal arithmetic."""
    hi, lo = _halves(w)
    return f"cast({hi} * cast('{1 << 64}' as decimal(20,0)) + {lo} as decimal(38,0))"


def uint128_decimal(w: str) -> Column:
    """Exact value of a word below 10^38 as decimal(38,0); NULL otherwise.

    Liquidity sums are therefore exact, and a closed position nets to exactly zero.
    """
    return F.expr(f"case when {_uint128_fits_sql(w)} then {_uint128_sql(w)} end")


# Exact 256-bit decimal text. The word is split into eight 32-bit chunks that
# are folded with Horner's rule into nine base-10^9 limbs inside one
# `aggregate` call; every intermediate fits a 64-bit integer.
_LIMBS = 9
_BASE = 10**9


def _horner_sql(chunks_sql: str) -> str:
    init = "named_struct(" + ", ".join(f"'l{i}', 0L" for i in range(_LIMBS)) + ")"
    fields = []
    carry = "x"
    for i in range(_LIMBS):
        t = f"(acc.l{i} * 4294967296L + {carry})"
        fields.append(f"'l{i}', {t} % {_BASE}L")
        carry = f"({t} div {_BASE}L)"
    step = "named_struct(" + ", ".join(fields) + ")"
    pieces = [f"cast(acc.l{_LIMBS - 1} as string)"]
    pieces += [f"lpad(cast(acc.l{i} as string), 9, '0')" for i in range(_LIMBS - 2, -1, -1)]
    finish = "regexp_replace(concat(" + ", ".join(pieces) + "), '^0+(?=[0-9])', '')"
    return f"aggregate({chunks_sql}, {init}, (acc, x) -> {step}, acc -> {finish})"


def _chunks_sql(w: str, plus_one: bool) -> str:
    parts = [f"cast(conv(substring({w}, {1 + 8 * k}, 8), 16, 10) as bigint)" for k in range(8)]
    if plus_one:
        parts[-1] = f"({parts[-1]} + 1L)"
    return "array(" + ", ".join(parts) + ")"


def _wide_text_sql(w: str, plus_one: bool = False) -> str:
    return _horner_sql(_chunks_sql(w, plus_one))


def uint_text(w: str) -> Column:
    """Exact unsigned decimal text of a 256-bit word, without leading zeros.

    Words below 2^63 go through ``conv`` and words below 10^38 through exact
    decimal(38,0) arithmetic, both inside generated code; only wider words
    pay for the limb arithmetic, which `CASE WHEN` evaluates lazily.
    """
    return F.expr(
        f"case when {_uint63_fits_sql(w)} then {_low_sql(w, 16)} when {_uint128_fits_sql(w)} then cast({_uint128_sql(w)} as string)"
        f" else {_wide_text_sql(w)} end"
    )


def int_text(w: str) -> Column:
    """Exact two's-complement signed decimal text of a 256-bit word."""
    complement = f"translate({w}, '0123456789abcdef', 'fedcba9876543210')"
    negative = _negative_sql(w, 64)
    # |v| - 1 is the complement's value; below 10^38 - 1 the magnitude stays in decimal(38,0).
    small_neg = f"({_uint128_fits_sql(complement)} and {_uint128_sql(complement)} < cast('{10**38 - 1}' as decimal(38,0)))"
    return F.expr(
        f"case when {_int_fits_sql(w, 64)} then {_low_sql(w, 16, -10)}"
        f" when not {negative} and {_uint128_fits_sql(w)} then cast({_uint128_sql(w)} as string)"
        f" when {negative} and {small_neg} then concat('-', cast(cast({_uint128_sql(complement)} + 1 as decimal(38,0)) as string))"
        f" when {negative} then concat('-', {_wide_text_sql(complement, plus_one=True)}) else {_wide_text_sql(w)} end"
    )


def text_to_double(text: Column) -> Column:
    """Nearest double to an exact decimal text (Java's correctly rounded parse)."""
    return text.try_cast("double")
