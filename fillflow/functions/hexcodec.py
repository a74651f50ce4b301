"""Column expressions for hex text and 256-bit big-endian words.

Chain logs carry ids and amounts as 32-byte words. Spark has no 256-bit
integer, and ``conv`` stops at 64 bits, so the conversions below are built from
``conv`` on small slices plus ``bigint`` and ``decimal(38,0)`` arithmetic; no
Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_HEX = 64

# ----------------------------------------------------------------- hex text


def bare_hex(c: Column) -> Column:
    """Lowercase hex text without a ``0x`` prefix; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"^0[xX]", ""))


def bare_hex_array(c: Column) -> Column:
    """``bare_hex`` applied to every element of an array of hex strings."""
    return F.transform(c, bare_hex)


def word(data: Column, index: Column) -> Column:
    """The 0-based ``index``-th 32-byte word of bare hex ``data``; NULL if absent or incomplete."""
    complete = (index >= 0) & (F.length(data) >= (index + 1) * WORD_HEX)
    return F.when(complete, F.substring(data, index * WORD_HEX + 1, WORD_HEX))


def address_of(word_hex: Column) -> Column:
    """An address is the last 20 bytes (40 hex digits) of its word."""
    return F.substring(word_hex, WORD_HEX - 40 + 1, 40)


def small_uint(word_hex: Column) -> Column:
    """A word holding a small unsigned value (a side code), as ``int``.

    The value must be below 2**28; an ABI ``uint8`` always is.
    """
    return F.conv(F.substring(word_hex, WORD_HEX - 7 + 1, 7), 16, 10).cast("int")


# ------------------------------------------------------ 256-bit to decimal text
#
# A word is read as ten 28-bit limbs (70 hex digits, zero padded). Its decimal
# digits are produced in base 10**9: digit j is the sum over limbs of
# limb_i * (digit j of 2**(28 i)), which stays below 2**63, and a carry pass
# then normalizes each digit below 10**9.

_LIMB_BITS = 28
_LIMB_HEX = _LIMB_BITS // 4
_LIMBS = 10
_BASE = 10**9
_BASE_DIGITS = 9
_OUT_DIGITS = 9  # 9 base-10**9 digits cover the 78 decimal digits of 2**256 - 1

# _POWER_DIGITS[i][j]: the j-th base-10**9 digit of 2**(28 i).
_POWER_DIGITS = [
    [(2 ** (_LIMB_BITS * i) // _BASE**j) % _BASE for j in range(_OUT_DIGITS)]
    for i in range(_LIMBS)
]


def _uint256_text_sql(hex_sql: str) -> str:
    width = _LIMB_HEX * _LIMBS
    padded = f"lpad({hex_sql}, {width}, '0')"
    limbs = (
        f"transform(sequence(0, {_LIMBS - 1}), i -> cast(conv(substring({padded}, "
        f"{width - _LIMB_HEX + 1} - {_LIMB_HEX} * i, {_LIMB_HEX}), 16, 10) as bigint))"
    )
    table = "array(" + ", ".join(
        "array(" + ", ".join(f"{d}L" for d in row) + ")" for row in _POWER_DIGITS
    ) + ")"
    raw = (
        f"transform(sequence(0, {_OUT_DIGITS - 1}), j -> aggregate(sequence(0, {_LIMBS - 1}), 0L, "
        f"(acc, i) -> acc + l[i] * {table}[i][j]))"
    )
    carried = (
        f"aggregate({raw}, named_struct('c', 0L, 's', ''), (acc, x) -> named_struct("
        f"'c', (x + acc.c) div {_BASE}L, "
        f"'s', concat(lpad(cast((x + acc.c) % {_BASE}L as string), {_BASE_DIGITS}, '0'), acc.s))).s"
    )
    text = f"aggregate(array({limbs}), '', (unused, l) -> {carried})"
    # Words below 2**64 (the collateral id 0 among them) need only conv on their last 16 digits.
    small = f"substring({hex_sql}, 1, {WORD_HEX - 16}) = '{'0' * (WORD_HEX - 16)}'"
    return (f"CASE WHEN {hex_sql} IS NULL THEN NULL "
            f"WHEN length({hex_sql}) = {WORD_HEX} AND {small} THEN conv(substring({hex_sql}, {WORD_HEX - 15}, 16), 16, 10) "
            f"ELSE regexp_replace({text}, '^0+(?=.)', '') END")


def uint256_text(column_name: str) -> Column:
    """Decimal text of the bare-hex word held in ``column_name`` (all 78 digits kept).

    A single column expression built from higher-order functions, so that it
    composes with the other decoding expressions without growing the
    generated code past the JVM's method size limit.
    """
    return F.expr(_uint256_text_sql(f"`{column_name}`"))


# --------------------------------------------------------- 256-bit to amount

_TWO_POW_64 = 2**64
_AMOUNT_LIMIT = 10**38
# A word below 10**38 has its upper 128 bits clear; its value is hi * 2**64 + lo.
_LIMIT_HI, _LIMIT_LO = divmod(_AMOUNT_LIMIT, _TWO_POW_64)


def uint256_amount(word_hex: Column, what: Column) -> Column:
    """A bare-hex word as ``decimal(38,0)``.

    A value of 10**38 or more cannot be held and raises an error naming
    ``what`` instead of turning into NULL or a wrapped number. Anything but a
    full 64-digit word gives NULL, so the expression is safe to evaluate on
    rows that a later filter drops.
    """
    upper_clear = F.substring(word_hex, 1, 32) == F.lit("0" * 32)
    hi = F.conv(F.substring(word_hex, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(word_hex, 49, 16), 16, 10).cast("decimal(20,0)")
    too_big = (~upper_clear) | (hi > F.lit(Decimal(_LIMIT_HI))) | (
        (hi == F.lit(Decimal(_LIMIT_HI))) & (lo >= F.lit(Decimal(_LIMIT_LO)))
    )
    value = hi.cast("decimal(38,0)") * F.lit(Decimal(_TWO_POW_64)) + lo
    return (
        F.when(word_hex.isNull() | (F.length(word_hex) != WORD_HEX), F.lit(None).cast("decimal(38,0)"))
        .when(
            too_big,
            F.raise_error(F.concat(
                F.lit("amount of 10^38 or more cannot be stored as decimal(38,0): "), what,
            )).cast("decimal(38,0)"),
        )
        .otherwise(value.cast("decimal(38,0)"))
    )
