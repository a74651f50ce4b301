"""Exact decimal arithmetic for amounts, ratios and their text forms.

Amounts are ``decimal(38,0)`` and ratios ``decimal(38,18)``. Spark's plain
``/`` between two ``decimal(38,0)`` values keeps only 6 fractional digits, and
``div`` wraps past 2**63 without an error, so ratios are computed by long
division: the whole part from an exact multiple, then two 9-digit steps on the
remainder, then half-up rounding. Everything is a JVM-side column expression.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(38,0)"
RATIO = "decimal(38,18)"

_RATIO_INT_LIMIT = 10**20  # decimal(38,18) holds values below 10**20


def _dec(value: int) -> Column:
    return F.lit(Decimal(value))


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative decimal(38,0) ``a`` and positive ``b``, exact."""
    return ((a - a % b) / b).cast(AMOUNT)


# The exact quotient of any two amounts (struct fields ``a`` and ``b``) as text with 18 fractional
# digits, half up; 0 for a zero divisor. Each ``transform(array(x), v -> ...)[0]`` names a step's
# result, so it is evaluated once. Higher-order functions are evaluated by the interpreter, so this
# rarely taken branch stays out of the generated code of the surrounding projection. One SQL text is
# also far quicker to build than a tree of columns.
#
# 1. ``whole`` and the remainder ``r``; a divisor below 10**9 is divided in two parts of 19 digits, since a
#    quotient of 10**29 or more doesn't pass through Spark's ``decimal(38,6)``.
# 2. 18 digits of ``r / b``: two 9-digit steps, or for divisors from 10**29 one digit at a time. The next
#    digit is then how many tenths of ``b`` fit. A multiple ``k * b / 10`` is rounded up to ``m`` and ``over``
#    keeps what that added, in tenths, so nothing exceeds 38 digits.
# 3. Digits that round up to 10**18 carry into ``whole``.
_FLOOR = "cast(({a} - {a} % {b}) / {b} as decimal(38,0))".format


def _short_div(a: str, b: str) -> str:
    """SQL for floor(a / b) with a divisor below 10**9."""
    half = "10000000000000000000BD"
    rest = f"cast(top % {b} * {half} + {a} % {half} as decimal(38,0))"
    return (f"transform(array({_FLOOR(a=a, b=half)}), top -> transform(array({rest}), rest -> cast("
            f"{_FLOOR(a='top', b=b)} * {half} + {_FLOOR(a='rest', b=b)} as decimal(38,0)))[0])[0]")


_TWO_STEPS = f"""transform(array(cast(v.r * 1000000000BD as decimal(38,0))), x1 ->
    transform(array(cast((x1 % v.b) * 1000000000BD as decimal(38,0))), x2 ->
        cast({_FLOOR(a='x1', b='v.b')} as bigint) * 1000000000 + cast({_FLOOR(a='x2', b='v.b')} as bigint)
        + cast((x2 % v.b) * 2BD >= v.b as bigint))[0])[0]"""
_DIGIT_BY_DIGIT = f"""transform(array(named_struct('tenth', {_short_div('v.b', '10BD')}, 'last', cast(v.b % 10BD as int))), t ->
    transform(array(transform(sequence(0, 9), k -> named_struct(
        'm', cast(t.tenth * cast(k as decimal(1,0)) + (t.last * k + 9) div 10 as decimal(38,0)),
        'over', cast((t.last * k + 9) div 10 * 10 - t.last * k as int)))), tenths ->
        aggregate(sequence(1, 18), named_struct('r', v.r, 'd', 0L), (acc, i) ->
            transform(array(filter(tenths, m -> m.m <= acc.r)), fits -> named_struct(
                'r', cast(cast(acc.r - element_at(fits, -1).m as decimal(38,0)) * 10BD + element_at(fits, -1).over as decimal(38,0)),
                'd', acc.d * 10 + size(fits) - 1))[0],
            acc -> acc.d + cast(acc.r >= v.b - acc.r as int)))[0])[0]"""
_LONG_DIVISION = f"""p -> transform(transform(transform(
    array(named_struct('a', p.a, 'b', if(p.b = 0, cast(1 as decimal(38,0)), p.b), 'zero', p.b = 0)), v -> named_struct(
        'b', v.b, 'zero', v.zero, 'r', cast(v.a % v.b as decimal(38,0)),
        'whole', if(v.b < 1000000000BD, {_short_div('v.a', 'v.b')}, {_FLOOR(a='v.a', b='v.b')}))), v -> named_struct(
        'zero', v.zero, 'whole', v.whole, 'frac', if(v.b >= 1{'0' * 29}BD, {_DIGIT_BY_DIGIT}, {_TWO_STEPS}))), v ->
        if(v.zero, '0.{'0' * 18}', concat(
            cast(cast(v.whole + cast(v.frac >= 1{'0' * 18} as int) as decimal(38,0)) as string), '.',
            lpad(cast(v.frac % 1{'0' * 18} as string), 18, '0'))))[0]"""


def _long_division(a: Column, b: Column) -> Column:
    """``a / b`` for any amounts as text with 18 fractional digits, half up; 0 for a zero divisor."""
    return F.call_function("transform", F.array(F.struct(a.alias("a"), b.alias("b"))), F.expr(_LONG_DIVISION))[0]


class Ratio:
    """The exact quotient a / b of two non-negative amounts, rounded half up at 18 places.

    A zero divisor gives 0. Operands below 10**20 take Spark's own ``decimal(20,0) / decimal(20,0)``,
    which is ``decimal(38,18)`` rounded half up; only larger operands take the long division.
    """

    def __init__(self, numerator: Column, denominator: Column):
        self._a, self._b = numerator.cast(AMOUNT), denominator.cast(AMOUNT)

    def _small(self) -> Column:
        return (self._a < _dec(_RATIO_INT_LIMIT)) & (self._b < _dec(_RATIO_INT_LIMIT)) & (self._b > 0)

    def _fast(self) -> Column:
        return self._a.cast("decimal(20,0)") / self._b.cast("decimal(20,0)")

    def text(self) -> Column:
        """Plain decimal text with 18 fractional digits, e.g. ``0.400000000000000000``; no upper limit."""
        return F.when(self._small(), self._fast().cast("string")).otherwise(_long_division(self._a, self._b))

    def value(self) -> Column:
        """As ``decimal(38,18)``; NULL when the quotient is 10**20 or more."""
        return F.when(self._small(), self._fast()).otherwise(_long_division(self._a, self._b).try_cast(RATIO))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as ``decimal(38,18)``, half up; 0 when the divisor is 0."""
    return Ratio(numerator, denominator).value()


def scaled(amount: Column, decimals: int = 18) -> Column:
    """``amount / 10**decimals`` exactly, as ``decimal(38,18)``; text that does not parse gives 0."""
    text = F.concat(amount.cast("string"), F.lit(f"E-{decimals}"))
    return F.coalesce(text.try_cast(RATIO), F.lit(0).cast(RATIO))


def ratio_parts(value: Column) -> tuple[Column, Column]:
    """A non-negative ``decimal(38,18)`` as its whole part and its fraction in units of 10**-18.

    Both are typed so that sums over 10**10 rows and more still fit 38 digits.
    """
    rest = (value % _dec(1)).cast("decimal(18,18)") * _dec(10**18)
    return F.floor(value).cast("decimal(28,0)"), rest.cast("decimal(28,0)")


def mean_of_parts(whole_sum: Column, rest_sum: Column, count: Column) -> Column:
    """The mean of ``count`` ratios from the sums of their :func:`ratio_parts`, half up at 18 places."""
    n, unit = count.cast("decimal(20,0)"), _dec(10**18)
    left = (whole_sum % n).cast("decimal(20,0)")
    low = (left * unit + rest_sum).cast(AMOUNT)
    up = F.when((low % n) * _dec(2) >= n, _dec(1)).otherwise(_dec(0))
    units = _floor_div(whole_sum.cast(AMOUNT), n).cast("decimal(20,0)") * unit + _floor_div(low, n) + up
    return F.when(whole_sum.isNotNull(), scaled(units.cast(AMOUNT)))


def ratio_difference(a: Column, b: Column) -> Column:
    """``a - b`` of two non-negative ``decimal(38,18)`` values, exact; NULL when either is NULL."""
    def units(value: Column) -> Column:
        whole, rest = ratio_parts(value)
        return (whole.cast("decimal(20,0)") * _dec(10**18) + rest).cast(AMOUNT)

    difference = (units(a) - units(b)).cast(AMOUNT)
    return F.when(difference.isNotNull(), scaled(difference))


def _without_trailing_zeros(s: Column) -> Column:
    return F.rtrim(F.rtrim(s, F.lit("0")), F.lit("."))


def plain_text(value: Column) -> Column:
    """Decimal text in plain notation, trailing fractional zeros and a bare point dropped.

    ``0.400`` becomes ``0.4`` and ``3.0`` becomes ``3``; integers are unchanged.
    """
    s = value.cast("string")
    return F.when(s.contains("."), _without_trailing_zeros(s)).otherwise(s)


def plain_text_of_text(s: Column) -> Column:
    """``plain_text`` for values that are already decimal text (any number of digits)."""
    return F.when(s.contains(".") & s.rlike(r"^-?[0-9]+\.[0-9]*$"), _without_trailing_zeros(s)).otherwise(s)


def exact_ratio_text(value: Column, numerator: Column, denominator: Column) -> Column:
    """Plain text of a ratio at 18 places whose ``decimal(38,18)`` column is ``value``.

    That column is NULL from 10**20 on; only then is the quotient computed again, as text.
    """
    return F.when(value.isNotNull(), plain_text(value)).otherwise(
        _without_trailing_zeros(Ratio(numerator, denominator).text()))
