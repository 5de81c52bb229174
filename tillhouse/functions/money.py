"""Exact money arithmetic.

Prices are stored as doubles but interpreted as their decimal string representation. Sums of doubles
depend on partitioning and round ties incorrectly, so only final results are cast back to double.

Nearly all prices are whole cents, and those are multiplied and summed as 64-bit integers, at less than
half the cost of 38-digit decimals. Other prices fall back to slower decimal arithmetic with a scale of
18. For prices of 10^19 or more, or sale values of 10^22 or more, a double has no cent precision, so
they are stored as doubles in a separate overflow term. Every finite price is therefore supported.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    rint,
    struct,
    try_divide,
    try_multiply,
)

MONEY_TYPE = "decimal(38,2)"
_PRICE_TYPE = "decimal(37,18)"
_LONG_DECIMAL_TYPE = "decimal(19,0)"
_CENT = Decimal("0.01")
_TENTH_OF_A_CENT = Decimal("0.001")
_MILLION, _BILLION = 10**6, 10**9
_HUGE_PRICE, _HUGE_VALUE = 1e19, 1e22

# Below this limit, every whole number of cents is exact as a double and has a distinct string representation.
_EXACT_DOUBLE_LIMIT = 1e15


@dataclass(frozen=True)
class Money:
    """An amount stored as an ``exact`` decimal plus a ``huge`` overflow double, which is zero except for extreme values.

    Tables store both terms in a struct: write it with :meth:`alias` and read it with :meth:`of`.
    """

    exact: Column
    huge: Column

    @classmethod
    def of(cls, name: str) -> "Money":
        return cls(col(name)["exact"], col(name)["huge"])

    @classmethod
    def from_terms(
        cls, exact: Column | Decimal | int, overflow: float = 0.0
    ) -> "Money":
        return cls(lit(exact).cast(MONEY_TYPE), lit(overflow).cast("double"))

    def alias(self, name: str) -> Column:
        return struct(self.exact.alias("exact"), self.huge.alias("huge")).alias(name)

    def double(self) -> Column:
        return self.exact.cast("double") + self.huge

    def sort_key(self) -> Column:
        """Return a sort key that orders amounts even when they are equal at double precision."""
        return struct(self.double().alias("rounded"), self.exact.alias("exact"))

    def each(self, func: Callable[[Column], Column]) -> "Money":
        """Apply ``func`` to both terms. Their sum must remain meaningful, as it does with ``lag`` or ``avg``."""
        return Money(func(self.exact), func(self.huge))

    def when(self, condition: Column) -> "Money":
        return self.each(lambda term: F.when(condition, term))

    def sum(self, over: WindowSpec | None = None) -> "Money":
        """Sum the amounts in a group or over a window, returning zero if there are none."""
        return self.each(
            lambda term: or_zero(
                F.sum(term) if over is None else F.sum(term).over(over)
            )
        )

    def divided_by(self, divisor: Column) -> "Money":
        """Divide the amount by a positive integer and round to cents."""
        return Money(divide_to_cents(self.exact, divisor), self.huge / divisor)

    def share_of(self, total: "Money") -> Column:
        """Return the ratio of this amount to ``total`` as a double, or null if ``total`` is zero."""
        return safe_divide(self.double(), total.double())

    def __add__(self, other: "Money") -> "Money":
        return Money(self.exact + other.exact, self.huge + other.huge)

    def __sub__(self, other: "Money") -> "Money":
        return Money(self.exact - other.exact, self.huge - other.huge)

    def __mul__(self, multiplier: Column | int) -> "Money":
        return self.each(lambda term: term * multiplier)

    def __lt__(self, other: "Money") -> Column:
        return (self - other).double() < 0

    def __abs__(self) -> "Money":
        return self.each(lambda term: F.when(self.double() < 0, -term).otherwise(term))


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number)


def exact(price: Column) -> Column:
    """Cast the finite double ``price`` to the decimal that matches its string representation."""
    return price.cast(_PRICE_TYPE)


def multiply_to_cents(price: Column, quantity: Column) -> Column:
    """Multiply a non-negative decimal ``price`` by an integer ``quantity`` and round half up to cents.

    The integer and fractional parts are multiplied separately. A single product would exceed 38
    digits, and Spark would round it to six decimal places before it is rounded to cents.
    """
    decimal_quantity = quantity.cast(_LONG_DECIMAL_TYPE)
    fraction = (price % 1).cast("decimal(18,18)")
    return (
        floor(price) * decimal_quantity + F.round(fraction * decimal_quantity, 2)
    ).cast(MONEY_TYPE)


def divide_to_cents(total: Column, divisor: Column) -> Column:
    """Divide a decimal ``total`` by a positive integer ``divisor`` and round to cents, with ties away from zero.

    The quotient is first truncated to a tenth of a cent. This makes the division exact and avoids
    double rounding of results just below half a cent.
    """
    remainder = total % (divisor * _TENTH_OF_A_CENT)
    return F.round((total - remainder) / divisor, 2).cast(MONEY_TYPE)


def sale_value(price: Column, quantity: Column) -> Money:
    """Multiply a positive double ``price`` by ``quantity`` and round half up to cents."""
    return _value(price, quantity).each(or_zero)


def sale_value_as_double(price: Column, quantity: Column) -> Column:
    """Return :func:`sale_value` as the nearest double."""
    cents = _try_to_cents(price) * quantity.cast("double")
    value = _value(price, quantity)
    return coalesce(
        F.when(cents < _EXACT_DOUBLE_LIMIT, cents / 100),
        value.exact.cast("double"),
        value.huge,
    )


def price_difference_value(
    price: Column, other_price: Column, quantity: Column
) -> Column:
    """Return the absolute difference of two finite prices times ``quantity``, rounded half up to cents, as a double."""
    rounded_value = multiply_to_cents(
        F.abs(exact(price) - exact(other_price)), quantity
    ).cast("double")
    return F.when(
        exceeds_decimal_limit(F.abs(price) + F.abs(other_price), quantity),
        F.abs(price - other_price) * quantity,
    ).otherwise(rounded_value)


def exceeds_decimal_limit(price: Column, quantity: Column) -> Column:
    """Return true if a sale is too large for decimal arithmetic and its value is stored as a double."""
    return (price >= _HUGE_PRICE) | (price * quantity >= _HUGE_VALUE)


def sum_sale_values(price: Column, quantity: Column | int = 1) -> Money:
    """Sum :func:`sale_value` over a group, returning zero if there are no values."""
    quantity = lit(quantity)
    value = _value(price, quantity)
    total = _sum_cents(
        try_multiply(_try_to_cents(price), quantity),
        (value.exact * 100).cast("decimal(25,0)"),
    )
    return Money(total, F.sum(value.huge)).each(or_zero)


def sum_prices(price: Column) -> Money:
    """Sum the prices in a group as unrounded decimals, returning zero if there are none."""
    cents = _try_to_cents(price)
    fallback_price = F.when(cents.isNull() & (price < _HUGE_PRICE), exact(price))
    subtotal = or_zero(_sum_cents(cents, floor(fallback_price) * 100))
    fraction_sum = or_zero(F.sum(fallback_price % 1)).cast(_PRICE_TYPE)
    in_range_subtotal = subtotal.try_cast(_PRICE_TYPE)
    overflow = or_zero(F.sum(F.when(price >= _HUGE_PRICE, price))) + or_zero(
        F.when(in_range_subtotal.isNull(), subtotal.cast("double"))
    )
    return Money(or_zero(in_range_subtotal) + fraction_sum, overflow)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def or_zero(number: Column) -> Column:
    """Return ``number``, or zero if it is null."""
    return coalesce(number, lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning zero if there are none."""
    return or_zero(F.sum(F.when(condition, value)))


def _value(price: Column, quantity: Column) -> Money:
    """Return the sale value in either the exact or the overflow term, leaving the other null."""
    exceeds_limit = exceeds_decimal_limit(price, quantity)
    return Money(
        F.when(~exceeds_limit, multiply_to_cents(exact(price), quantity)),
        F.when(exceeds_limit, price * quantity),
    )


def _try_to_cents(price: Column) -> Column:
    """Convert ``price`` to integer cents, or return null if it has fractional cents or is too large to convert exactly."""
    cents = rint(price * 100)
    return F.when(
        (cents / 100 == price) & (F.abs(cents) < _EXACT_DOUBLE_LIMIT),
        cents.cast("long"),
    )


def _sum_cents(*candidates: Column) -> Column:
    """Sum each row's first non-null candidate, given in cents, and return the total as ``MONEY_TYPE``.

    Three groups of digits are summed separately, so the total can exceed 64 bits without overflowing.
    """
    millions = coalesce(
        *(call_function("div", cents, lit(_MILLION)) for cents in candidates)
    )
    remainder = coalesce(*((cents % _MILLION).cast("long") for cents in candidates))
    upper_sum = F.sum(call_function("div", millions, lit(_BILLION)))
    middle_sum = F.sum(millions % _BILLION)
    return (
        (
            (upper_sum.cast(_LONG_DECIMAL_TYPE) * _BILLION + middle_sum) * _MILLION
            + F.sum(remainder)
        )
        * _CENT
    ).cast(MONEY_TYPE)
