"""Number parsing and exact rounding.

``round_half_up_exact`` rounds the exact binary value of a double, half away
from zero, without leaving the JVM. A finite double ``a`` with exponent
``e = floor(log2 a)`` equals ``n / 2**k`` for the integer ``n = a * 2**k``
with ``k = 52 - e``; multiplying by a power of two is exact. Rounding to
``s`` decimals is then integer arithmetic: ``floor((10**s * n + 2**(k-1)) / 2**k)``.
Casting a double to DECIMAL would instead round its shortest decimal text,
which differs exactly at ties such as 172.45 (stored as 172.4499999...).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or
# a fraction alone, and an optional exponent. No hex, no type suffixes.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def java_trim(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def parse_decimal_number(text: Column) -> Column:
    """Text read as a decimal number (DOUBLE) after trimming; null otherwise."""
    t = java_trim(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Keeps large expressions that use their input many times from being
    copied into every use site of generated code.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _round_abs(a: Column, scale: int) -> Column:
    e0 = F.floor(F.log2(a))
    e = F.when(a < F.pow(F.lit(2.0), e0), e0 - 1).otherwise(e0)
    k = F.least(F.lit(52) - e, F.lit(60)).cast("int")
    n = (a * F.pow(F.lit(2.0), k)).cast("bigint")
    p = F.pow(F.lit(2.0), k).cast("bigint")
    x2 = n * F.lit(10 ** scale) + F.pow(F.lit(2.0), k - 1).cast("bigint")
    # x2 - x2 % p is a multiple of 2**k whose quotient is small, so the
    # division below is exact in floating point.
    q = ((x2 - x2 % p) / p).cast("bigint")
    dec = f"decimal(38,{scale})"
    return (F.when(a == 0, F.lit(0).cast(dec))
            .when(k <= 0, a.try_cast(dec))
            .otherwise((q.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(dec)))


def round_half_up_exact(x: Column, scale: int) -> Column:
    """Round a DOUBLE's exact value half away from zero to ``scale`` decimals.

    Returns DECIMAL(38, scale); null for null, NaN and infinities. Exact for
    magnitudes from 2**-7 up; smaller values round to zero at scales <= 2.
    """
    if not 0 <= scale <= 2:
        raise ValueError("scale must be 0, 1 or 2")
    dec = f"decimal(38,{scale})"

    def body(v: Column) -> Column:
        rounded = let(F.abs(v), lambda a: _round_abs(a, scale))
        signed = F.when(v < 0, -rounded).otherwise(rounded).try_cast(dec)
        finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        return F.when(finite, signed).otherwise(F.lit(None).cast(dec))

    return let(x.cast("double"), body)


def fixed_text(x: Column, scale: int) -> Column:
    """A DOUBLE as text with exactly ``scale`` decimals, exact half-up rounding."""
    return round_half_up_exact(x, scale).cast("string")
