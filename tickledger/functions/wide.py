"""Exact sums of 256-bit numbers, which have up to 78 digits, with built-in decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Each number is summed in three parts of 26 digits, each exact in a decimal(38,0).
PART, PARTS = 26, 3
EXACT = "decimal(38,0)"


def parts(number: Column) -> list[Column]:
    """A number's decimal text as parts, the lowest digits first; null counts as 0."""
    padded = F.lpad(F.coalesce(number, F.lit("0")), PART * PARTS, "0")
    return [F.substring(padded, 1 + PART * (PARTS - 1 - k), PART).cast(EXACT) for k in range(PARTS)]


def text(parts: list[Column]) -> Column:
    """The decimal text of sums of parts, which may be negative or too large for their place."""
    base = F.lit("1" + "0" * PART).cast(EXACT)

    def carried(parts: list[Column]) -> list[Column]:
        out, carry = [], F.lit(0).cast(EXACT)
        for p in parts[:-1]:
            total = (p + carry).cast(EXACT)
            low = F.pmod(total, base).cast(EXACT)
            carry = ((total - low) / base).cast(EXACT)
            out.append(low)
        return [*out, (parts[-1] + carry).cast(EXACT)]

    def digits(parts: list[Column]) -> Column:
        joined = F.concat(*[F.lpad(p.cast("string"), PART, "0") for p in reversed(parts)])
        return F.regexp_replace(joined, "^0+(?=.)", "")

    own = carried(parts)
    return F.when(own[-1] < 0, F.concat(F.lit("-"), digits(carried([(-p).cast(EXACT) for p in parts])))).otherwise(digits(own))
